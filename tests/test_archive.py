from tarpit.plans.ingest import typed_events
from tarpit.sources.tables import read_raw_events
from tarpit.streaming import archive as A
from tarpit.streaming.archive import FIELDS


def _rows(archive) -> list:
    return sorted(((tuple(r)[3:], (r.source, r.source_id)) for r in archive.collect()), key=lambda r: r[1])


def test_events_move_once_on_their_way_to_the_archive(spark, sf_small, monkeypatch):
    """They are dealt by date and part, and a date of many parts still keeps each event once."""
    monkeypatch.setattr(A, "PART_ROWS", 50)
    log = typed_events(read_raw_events(spark, sf_small))
    events = A.distinct_events(log.unionByName(log), "log", "seq")
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Exchange hashpartitioning(event_date" in plan
    first = {}
    for row in log.select("seq", *FIELDS).orderBy("seq").collect():
        first.setdefault(tuple(row)[1:], row.seq)
    assert sorted(r.source_id for r in events.collect()) == sorted(first.values())
