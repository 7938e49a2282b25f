"""Field profile of built documents; some bodies are damaged on purpose."""

from __future__ import annotations

from datetime import datetime

from arenaflow.operators.fields import document_field_profile

DAYS = [datetime(2026, 2, day) for day in range(1, 8)]


def test_every_path_and_type_counts_documents(spark):
    bodies = [
        '{"info": {"players": [{"kills": 1}, {"kills": 2.5}, {"kills": "3"}, 7], "mode": null}}',
        ' {"info": {"players": [], "new": {"deep": [[true], [1e3]]}}, "Info": {}} ',
        '{"info": 5, "info": "again"}', '{"a.b": [null], "": {"x": false}, "q\\u0041": -0}',
        '{"info": {"players": [1]}', "[]", '{"n": NaN}']
    rows = spark.createDataFrame([*zip(DAYS, bodies), (DAYS[0], None), (DAYS[0], ""),
                                  (DAYS[4], bodies[0]), (DAYS[4], bodies[0])],
                                 "landed_at timestamp, payload string")
    got = {(r.path, r.json_type): (r.documents, r.first_landed_at.day, r.last_landed_at.day)
           for r in document_field_profile(rows).collect()}
    assert got == {
        ("info", "object"): (4, 1, 5), ("info.players", "array"): (4, 1, 5),
        ("info.players[]", "object"): (3, 1, 5), ("info.players[]", "number"): (3, 1, 5),
        ("info.players[].kills", "number"): (3, 1, 5),
        ("info.players[].kills", "string"): (3, 1, 5), ("info.mode", "null"): (3, 1, 5),
        ("info.new", "object"): (1, 2, 2), ("info.new.deep", "array"): (1, 2, 2),
        ("info.new.deep[]", "array"): (1, 2, 2), ("info.new.deep[][]", "boolean"): (1, 2, 2),
        ("info.new.deep[][]", "number"): (1, 2, 2), ("Info", "object"): (1, 2, 2),
        ("info", "number"): (1, 3, 3), ("info", "string"): (1, 3, 3),
        ("a.b", "array"): (1, 4, 4), ("a.b[]", "null"): (1, 4, 4), ("", "object"): (1, 4, 4),
        (".x", "boolean"): (1, 4, 4), ("qA", "number"): (1, 4, 4)}
