"""Builders of small match documents for tests.

Players, ids and numbers are made up for the tests."""

from __future__ import annotations

import copy
import json
from datetime import date, datetime

# (kills, deaths, assists, lane minions, neutral minions, damage) per seat
_STATS = [
    (6, 5, 9, 176, 8, 18842), (3, 4, 7, 150, 4, 15000), (10, 3, 7, 188, 13, 23456),
    (1, 6, 10, 40, 2, 8000), (1, 7, 19, 28, 1, 7100), (4, 7, 5, 160, 10, 17000),
    (9, 8, 12, 25, 119, 13900), (7, 5, 6, 180, 6, 21000), (3, 9, 4, 140, 3, 12000),
    (0, 0, 12, 30, 1, 5000),
]
POSITIONS = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]
CREATED_MS = 1770000000000  # 2026-02-02 02:40:00 UTC
DURATION = 1842


def player(seat: int, **overrides) -> dict:
    k, d, a, lane, neutral, dmg = _STATS[seat - 1]
    entry = {
        "participantId": seat, "puuid": f"test-player-{seat:02d}", "summonerName": "",
        "teamId": 100 if seat <= 5 else 200, "teamPosition": POSITIONS[(seat - 1) % 5],
        "championId": 10 + seat, "championName": f"Champ{seat}", "win": seat <= 5,
        "kills": k, "deaths": d, "assists": a, "goldEarned": 10000 + seat,
        "totalMinionsKilled": lane, "neutralMinionsKilled": neutral,
        "totalDamageDealtToChampions": dmg, "visionScore": 20 + seat,
    }
    entry.update(overrides)
    return entry


def document(match_id: str = "NA1_0000000001", mode: str | None = "CLASSIC",
             duration=DURATION, players: list[dict] | None = None, **info) -> dict:
    body = {
        "metadata": {"dataVersion": "2", "matchId": match_id,
                     "participants": [p["puuid"] for p in (players or [])]},
        "info": {"gameCreation": CREATED_MS, "gameDuration": duration,
                 "gameId": 1, "gameMode": mode, "gameType": "MATCHED_GAME",
                 "gameVersion": "16.1.1", "queueId": 420,
                 "participants": players if players is not None
                 else [player(s) for s in range(1, 11)]},
    }
    body["info"].update(info)
    return body


def rows(*docs, run_id: str = "20260202T030000Z-00000001") -> list[tuple]:
    """Payload rows (match_id, ingest_date, run_id, landed_at, payload)."""
    out = []
    for i, d in enumerate(docs):
        text = d if isinstance(d, str) else json.dumps(d)
        mid = (d.get("metadata", {}).get("matchId") or "NA1_0") if isinstance(d, dict) else "NA1_0"
        out.append((str(mid).strip() or "NA1_0", date(2026, 2, 2), f"{run_id}{i}",
                    datetime(2026, 2, 2, 3, i), text))
    return out


def clone(doc: dict) -> dict:
    return copy.deepcopy(doc)


PAYLOAD_DDL = ("match_id string, ingest_date date, run_id string, landed_at timestamp, "
               "payload string")
