"""Merging the files of the landed event table."""

from campusflow.session import use_utc
from campusflow.sources.tables import read_input
from campusflow.streaming import events
from tests.conftest import data_root


def test_merging_keeps_every_event_once(spark, tmp_path):
    use_utc(spark)
    table = str(tmp_path / "events")
    write = events.write_ingest_batch(table, str(tmp_path / "quarantine"))
    batches = read_input(spark, data_root("odd"), "event_messages").randomSplit([1.0] * 6, seed=1)

    def rows():
        return sorted(events.read_events(spark, table).collect(), key=str)

    def files():
        return {r.event_date: r.files for r in events.event_files(spark, table).collect()}

    for number, batch in enumerate(batches[:4]):
        write(batch, number)
    landed, before = rows(), files()
    events.compact_events(spark, table, 3)
    merged = files()
    assert rows() == landed
    assert all(merged[day] == 1 for day in before) and max(before.values()) > 1
    events.compact_events(spark, table, 3)
    assert files() == merged

    # A merge that was cut short has written files, but not named them.
    spark.read.parquet(f"{table}/batch_id=0").write.partitionBy("event_date").parquet(f"{table}/_merged/days/run=cut-short")
    for number, batch in enumerate(batches[4:], start=4):
        write(batch, number)
    grown = rows()
    assert len(grown) > len(landed)
    events.compact_events(spark, table, 5)
    assert rows() == grown
    assert set(files().values()) == {1}


def test_files_are_listed_without_reading_events(spark, tmp_path):
    use_utc(spark)
    table = tmp_path / "events"
    write = events.write_ingest_batch(str(table), str(tmp_path / "quarantine"))
    messages = read_input(spark, data_root("odd"), "event_messages")
    write(messages, 0)
    write(messages.where("false"), 1)  # nothing arrived
    sizes = {}
    for file in table.rglob("*.parquet"):
        sizes.setdefault(file.parent.name.removeprefix("event_date="), []).append(file.stat().st_size)
    days = {str(r.event_date): r["count"] for r in events.read_events(spark, str(table)).groupBy("event_date").count().collect()}
    found = events.event_files(spark, str(table))
    assert {str(r.event_date): (r.events, r.files, r.bytes) for r in found.collect()} == {
        day: (days[day], len(own), sum(own)) for day, own in sizes.items()
    }
    plan = found.select("event_date", "files", "bytes")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "parquet" not in plan, plan
