"""Tickets matched by their words against a full comparison. Texts are made up for the tests."""

from __future__ import annotations

import os
import re

import pytest

from deskpulse.operators import matching as MT
from deskpulse.plans import jobs
from deskpulse.sources.tables import Tables, read_tables


def full_comparison(tickets, top=5):
    words = {r["ticket_id"]: (r["status"], set(re.findall(r"[^\W_]+", f"{r['subject']} {r['description']}".lower()))) for r in tickets}
    finished = [(k, w) for k, (status, w) in words.items() if status in ("RESOLVED", "CLOSED")]
    for key, (status, own) in words.items():
        if status in ("OPEN", "IN_PROGRESS"):
            scores = sorted((len(own & w) / len(own | w) for _, w in finished if own & w), reverse=True)[:top]
            if scores:
                yield key, scores


def check(found, tickets):
    words = {r["ticket_id"]: set(re.findall(r"[^\W_]+", f"{r['subject']} {r['description']}".lower())) for r in tickets}
    by_source = {}
    for row in sorted(found, key=lambda r: (r["ticket_id"], r["rank"])):
        a, b = words[row["ticket_id"]], words[row["similar_ticket_id"]]
        assert row["similarity"] == pytest.approx(len(a & b) / len(a | b))
        by_source.setdefault(row["ticket_id"], []).append(row)
    for rows in by_source.values():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len({r["similar_ticket_id"] for r in rows}) == len(rows)
    assert {k: pytest.approx([r["similarity"] for r in rows]) for k, rows in by_source.items()} == dict(full_comparison(tickets))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_tickets(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    check(jobs.match_tickets_by_text(spark, path).collect(), read_tables(spark, path).tickets_once().collect())


@pytest.mark.parametrize("rare", [0, 3, 1000])
def test_rare_and_common_words_give_the_same_matches(spark, monkeypatch, rare):
    monkeypatch.setattr(MT, "RARE", rare)
    kinds = ["terminal shows an error code", "fee is wrong on my bill", "ÉCRAN noir depuis hier", "x"]
    rows = [(f"D{k:03}", ["RESOLVED", "CLOSED"][k % 2], kinds[k % 3], f"store {k % 4}, ref-{k} again " * (k % 3)) for k in range(60)]
    rows += [(f"S{k}", "OPEN", kinds[k % 4], f"ref {k * 7}!") for k in range(12)]
    rows += [("S90", "OPEN", "", ""), ("S91", "IN_PROGRESS", "unheard", "of"), ("S92", "IN_PROGRESS", "écran", "code bill"), ("X", "CANCELLED", "écran", "")]
    tickets = spark.createDataFrame(rows + rows[:5], "ticket_id string, status string, subject string, description string")
    found = MT.match_tickets_by_text(Tables(None, None, None, tickets, None)).collect()
    check(found, tickets.distinct().collect())
    assert not {"S90", "S91"} & {r["ticket_id"] for r in found}


def test_groups_are_matched_by_many_tasks(spark, data_dir, monkeypatch):
    files, written = {}, MT.written

    def counted(df, name):
        found = written(df, name)
        files.setdefault(name, len(found.inputFiles()))
        return found

    monkeypatch.setattr(MT, "written", counted)
    MT.match_tickets_by_text(read_tables(spark, os.path.join(data_dir, "sf0.01")))
    assert files["word-groups"] > 4
