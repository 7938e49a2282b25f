"""Declared schemas of the match documents and of the tables built from them.

Match documents are parsed against a declared schema, never inferred. Every
leaf is declared as text: the JSON reader then keeps a number, a quoted number
or a boolean as its literal text, and the strict converters in
``arenaflow.functions.values`` turn that text into typed values. A counter
written as ``"7"`` therefore becomes 7 instead of failing the whole document.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


# Leaf fields of one entry of info.participants, in document order.
PARTICIPANT_FIELDS = [
    "participantId", "puuid", "summonerName", "playerGameName", "playerTagLine",
    "teamId", "teamPosition", "individualPosition", "lane", "championId",
    "championName", "champLevel", "win", "kills", "deaths", "assists",
    "goldEarned", "goldSpent", "totalMinionsKilled", "neutralMinionsKilled",
    "totalDamageDealtToChampions", "totalDamageTaken", "visionScore",
    "wardsPlaced", "summoner1Id", "summoner2Id", "firstBloodKill", "timePlayed",
    "item0", "item1", "item2", "item3", "item4", "item5", "item6",
]

# Scalar fields of the info object.
INFO_FIELDS = [
    "gameCreation", "gameDuration", "gameStartTimestamp", "gameEndTimestamp",
    "gameId", "gameMode", "gameType", "gameVersion", "mapId", "platformId",
    "queueId", "endOfGameResult", "gameName", "tournamentCode",
]

OBJECTIVE_NAMES = ["baron", "dragon", "tower", "champion", "inhibitor", "riftHerald"]

_TEAM = T.StructType([
    T.StructField("teamId", S),
    T.StructField("win", S),
    T.StructField("bans", T.ArrayType(_text_struct(["championId", "pickTurn"]))),
    T.StructField("objectives", T.StructType([
        T.StructField(o, _text_struct(["first", "kills"])) for o in OBJECTIVE_NAMES
    ])),
])


def document_schema(participant_fields: list[str] | None = None,
                    info_fields: list[str] | None = None,
                    with_teams: bool = True, full_metadata: bool = True) -> T.StructType:
    """Schema of one match document.

    Without arguments this is the whole document. Jobs that read only a few
    fields pass the subsets they need, so the parser materialises nothing else.
    """
    pf = PARTICIPANT_FIELDS if participant_fields is None else participant_fields
    inf = INFO_FIELDS if info_fields is None else info_fields
    info = [T.StructField(n, S) for n in inf]
    info.append(T.StructField("participants", T.ArrayType(_text_struct(pf))))
    if with_teams:
        info.append(T.StructField("teams", T.ArrayType(_TEAM)))
    metadata = [T.StructField("dataVersion", S), T.StructField("matchId", S),
                T.StructField("participants", T.ArrayType(S))]
    if not full_metadata:
        metadata = [T.StructField("matchId", S)]
    return T.StructType([
        T.StructField("metadata", T.StructType(metadata)),
        T.StructField("info", T.StructType(info)),
    ])


DOCUMENT_SCHEMA = document_schema()

# The fields the silver transform reads; everything else is skipped by the parser.
SILVER_PARTICIPANT_FIELDS = [
    "participantId", "puuid", "summonerName", "teamId", "teamPosition",
    "championId", "championName", "win", "kills", "deaths", "assists",
    "goldEarned", "totalMinionsKilled", "neutralMinionsKilled",
    "totalDamageDealtToChampions", "visionScore",
]
SILVER_INFO_FIELDS = [
    "gameCreation", "gameDuration", "gameId", "gameMode", "gameType",
    "gameVersion", "queueId",
]
SILVER_DOCUMENT_SCHEMA = document_schema(SILVER_PARTICIPANT_FIELDS, SILVER_INFO_FIELDS,
                                         with_teams=False, full_metadata=False)

# The same with the team entries, and with the final items of each player.
TEAM_DOCUMENT_SCHEMA = document_schema(SILVER_PARTICIPANT_FIELDS, SILVER_INFO_FIELDS,
                                       full_metadata=False)
ITEM_FIELDS = [f"item{slot}" for slot in range(7)]
ITEM_DOCUMENT_SCHEMA = document_schema(SILVER_PARTICIPANT_FIELDS + ITEM_FIELDS,
                                       SILVER_INFO_FIELDS, with_teams=False,
                                       full_metadata=False)

MATCH_COLUMNS = [
    "match_id", "game_id", "game_created_at", "game_duration_seconds", "game_mode",
    "game_type", "game_version", "queue_id", "game_date",
]

PARTICIPANT_COLUMNS = [
    "match_id", "game_date", "game_version", "participant_id", "puuid",
    "summoner_name", "team_id", "team_position", "champion_id", "champion_name",
    "won", "kills", "deaths", "assists", "gold_earned", "lane_minions_killed",
    "neutral_minions_killed", "damage_to_champions", "vision_score", "kda", "cs",
    "damage_per_minute",
]

GOLD_KEYS = ["game_date", "game_version", "champion_id", "champion_name"]
GOLD_COLUMNS = GOLD_KEYS + [
    "player_games", "matches_played", "wins", "losses", "win_rate", "average_kda",
    "average_cs", "average_damage_per_minute",
]

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", S),
    T.StructField("started_at", S),
    T.StructField("completed_at", S),
    T.StructField("unique_match_ids", T.ArrayType(S)),
    T.StructField("unique_match_count", T.LongType()),
    T.StructField("uploaded_new", T.LongType()),
    T.StructField("skipped_existing", T.LongType()),
])

MANIFEST_COLUMNS = [f.name for f in MANIFEST_SCHEMA.fields]
