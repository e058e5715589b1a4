"""Typed values of a collection dump, in all spellings, and dumps split over tasks."""

from __future__ import annotations

import datetime as dt

from rentlake.sinks.scratch import scratch_dir
from rentlake.sources.extended_json import read_collection

# made up: one document in each spelling, and values that only look typed
DUMP = '''{
  "_id" : { "$oid" : "a1" },
  "n" : { "$numberLong" : "9223372036854775807" },
  "day" : { "$date" : { "$numberLong" : "-86400000" } },
  "price" : { "$numberDecimal" : "12.50" },
  "text" : "}\\n{ \\"$oid\\" : 1 }"
}
{
  "_id" : { "$oid" : "a2" },
  "n" : 7,
  "day" : { "$date" : "2022-01-03T00:00:00Z" },
  "price" : 12.5,
  "text" : ""
}
{
  "_id" : "a3",
  "n" : "007",
  "day" : { "$date" : 1641168000000 },
  "price" : null
}
{
  "_id" : "a4",
  "day" : "2022-01-03"
}
{
  "broken" :
}
'''


def test_all_spellings_of_typed_values(spark, tmp_path):
    for name, text in (("with.json", DUMP), ("without.json", DUMP.rstrip("\n"))):
        (tmp_path / name).write_text(text)
        schema = "_id string, n string, day date, price decimal(10,2), text string"
        found = {r[0]: tuple(r)[1:] for r in read_collection(spark, str(tmp_path / name), schema).collect()}
        day = dt.date(2022, 1, 3)
        assert found == {
            "a1": ("9223372036854775807", dt.date(1969, 12, 31), found["a1"][2], '}\n{ "$oid" : 1 }'),
            "a2": ("7", day, found["a1"][2], ""), "a3": ("007", day, None, None), "a4": (None, None, None, None),
            None: (None, None, None, None)}
        assert str(found["a1"][2]) == "12.50"


def test_one_large_file_is_read_by_many_tasks(spark):
    path = scratch_dir(spark, "t-dump")
    spark.range(0, 20_000, 1, 1).selectExpr("concat('{\n  \"n\" : ', id, '\n}') value").write.text(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_collection(spark, path, "n bigint")
        assert rows.rdd.getNumPartitions() > 4
        assert rows.selectExpr("count(n)", "count(distinct n)", "max(n)").first()[:] == (20_000, 20_000, 19_999)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
