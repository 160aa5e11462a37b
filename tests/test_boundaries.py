"""Boundary cases of selection, actions, exclusions, names and commands, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecare.functions.names import quote_name
from tablecare.operators import advisor as adv
from tablecare.operators.audit import audit_log
from tablecare.plans.maintenance import PlanOptions, maintenance_plan, split_table_name
from tablecare.sources.snapshots import collect_snapshots

STATS = ("database_id bigint, object_id bigint, index_id int, partition_number int, "
         "alloc_unit_type string, index_level int, avg_fragmentation_pct double, "
         "page_count bigint, snapshot_at timestamp_ntz")
T0 = dt.datetime(2024, 3, 30)
DBS = "database_id bigint, server_name string, database_name string, state int"


def _stats(spark, rows):
    full = [(r.get("db", 1), r.get("obj", 10), r.get("idx", 1), r.get("part", 1), "IN_ROW_DATA",
             r.get("level", 0), r.get("frag"), r.get("pages", 100), r.get("at", T0)) for r in rows]
    return spark.createDataFrame(full, STATS)


def _dbs(spark):
    return spark.createDataFrame([(1, "s", "db1", 0)], DBS)


def _cands(spark, rows, minimum=5.0):
    return {(r.object_id, r.index_id, r.partition_number): r
            for r in adv.select_candidates(_stats(spark, rows), _dbs(spark), minimum).collect()}


@pytest.mark.parametrize("frag", [4.99, None, float("nan")])
def test_not_fragmented_enough(spark, frag):
    assert _cands(spark, [{"frag": frag}]) == {}


@pytest.mark.parametrize("row", [{"frag": 90.0, "pages": 8}, {"frag": 90.0, "idx": 0},
                                 {"frag": 90.0, "level": 1}])
def test_never_candidates(spark, row):
    assert _cands(spark, [row]) == {}


def test_invalid_minimum_becomes_ten(spark):
    assert _cands(spark, [{"frag": 7.0}], minimum=-1) == {}
    assert _cands(spark, [{"frag": 10.0}], minimum=float("nan"))


def test_worst_row_per_work_key(spark):
    got = _cands(spark, [{"frag": 40.0}, {"frag": 0.0}], minimum=0)
    assert len(got) == 1 and got[(10, 1, 1)].fragmentation == 40.0


def _classify(spark, frag, parts=1, lob_cols=0):
    cands = adv.select_candidates(_stats(spark, [{"frag": frag}]), _dbs(spark))
    partitions = spark.createDataFrame([(1, 10, 1, p) for p in range(1, parts + 1)],
                                       "database_id bigint, object_id bigint, index_id int, "
                                       "partition_number int")
    cols = spark.createDataFrame([(1, 10, c, 34 if c <= lob_cols else 56, 16) for c in range(1, 4)],
                                 "database_id bigint, object_id bigint, column_id int, "
                                 "system_type_id int, max_length int")
    rows = adv.classify_action(cands, partitions, cols).collect()
    return rows[0].action if rows else None


@pytest.mark.parametrize("frag,parts,lobs,action", [
    (5.0, 1, 0, "REORGANIZE"), (29.99, 1, 0, "REORGANIZE"), (30.0, 1, 0, "REBUILD"),
    (90.0, 1, 1, "REORGANIZE"), (90.0, 1, 2, "REORGANIZE"), (90.0, 3, 0, "REORGANIZE_PARTITION"),
    (90.0, 1, 0, "REBUILD")])
def test_actions(spark, frag, parts, lobs, action):
    assert _classify(spark, frag, parts, lobs) == action


EXCL = ("database_id bigint, object_id bigint, index_id int, database_name string, "
        "object_name string, index_name string, exclusion_mask int")


@pytest.mark.parametrize("mask,day,kept", [
    (65, "2024-01-07", False), (65, "2024-01-13", False), (65, "2024-01-08", True),
    (0, "2024-01-07", True), (127, "2024-01-10", False)])
def test_exclusion_masks(spark, mask, day, kept):
    cands = adv.select_candidates(_stats(spark, [{"frag": 50.0, "part": 1},
                                                 {"frag": 50.0, "part": 2}]), _dbs(spark))
    excl = spark.createDataFrame([(1, 10, 1, "d", "o", "i", mask),
                                  (2, 10, 1, "d", "o", "i", 127)], EXCL)
    n = adv.apply_exclusions(cands, excl, day).count()
    assert n == (2 if kept else 0)


def test_select_databases_by_name(spark):
    info = spark.createDataFrame([(1, "s", "master", 0), (2, "s", "MSDB ", 0), (3, "s", "x", 6)],
                                 DBS)
    assert adv.select_databases(info, "master").count() == 0
    assert [r.database_id for r in adv.select_databases(info, "msdb").collect()] == [2]
    assert [r.database_id for r in adv.select_databases(info).collect()] == [2]


def test_quote_name(spark):
    df = spark.createDataFrame([("a]b",), (None,)], "n string")
    assert [r.q for r in df.select(quote_name("n").alias("q")).collect()] == ["[a]]b]", None]


def test_split_table_name():
    assert split_table_name("[my.db].dbo.[t]]x]") == ("my.db", "dbo", "t]x")


CAT = {
    "objects": ("database_id bigint, object_id bigint, schema_id int, schema_name string, "
                "object_name string"),
    "indexes": ("database_id bigint, object_id bigint, index_id int, index_type int, "
                "index_name string"),
}


class _Cat:
    def __init__(self, spark, stats, objects, indexes, servers, dbs=None, partitions=None):
        self.index_phys_stats = stats
        self.db_info = dbs if dbs is not None else spark.createDataFrame(
            [(1, "s1", "db1", 0)], DBS)
        self.db_objects = spark.createDataFrame(objects, CAT["objects"])
        self.db_indexes = spark.createDataFrame(indexes, CAT["indexes"])
        self.db_partitions = partitions if partitions is not None else spark.createDataFrame(
            [], "database_id bigint, object_id bigint, index_id int, partition_number int")
        self.db_columns = spark.createDataFrame(
            [], "database_id bigint, object_id bigint, column_id int, system_type_id int, "
                "max_length int")
        self.defrag_exclusions = spark.createDataFrame([], EXCL)
        self.srv_info = spark.createDataFrame(servers, "server_name string, edition_id bigint, "
                                                       "processor_count int")


def _plan(spark, servers, objects=None, max_dop=None, table_name=None):
    stats = _stats(spark, [{"frag": 50.0, "idx": 1}, {"frag": 40.0, "idx": 2},
                           {"frag": 60.0, "obj": 11}])
    objects = objects if objects is not None else [(1, 10, 1, "dbo", "t]1")]
    indexes = [(1, 10, 1, 1, "pk"), (1, 10, 2, 2, "ix"), (1, 11, 1, 1, "pk11")]
    cat = _Cat(spark, stats, objects, indexes, servers)
    opts = PlanOptions(as_of="2024-03-31 00:00:00", max_dop=max_dop, table_name=table_name)
    return {(r.object_id, r.index_id): r for r in maintenance_plan(cat, opts).collect()}


def test_commands_and_options(spark):
    got = _plan(spark, [("s1", 1804890536, 4)], max_dop=16)
    assert got[(10, 1)].command == "Alter Index [pk] On [db1].[dbo].[t]]1] " \
                                   "Rebuild With (Online = On, MaxDop = 4)"
    assert got[(10, 2)].index_name == "[ix]"  # two indexes of one table keep their own names
    assert got[(11, 1)].command == "error!"   # object missing from the catalog
    assert [r.seq for r in sorted(got.values(), key=lambda r: r.seq)] == [1, 2, 3]
    assert got[(11, 1)].seq == 1


def test_unsupported_edition_rebuilds_offline(spark):
    got = _plan(spark, [("s1", 123, 4)], max_dop=16)
    assert got[(10, 1)].command.endswith("Rebuild With (Online = Off)")
    assert got[(10, 1)].max_dop is None


def test_unknown_table_name_selects_nothing(spark):
    assert _plan(spark, [("s1", 1804890536, 4)], table_name="db1.dbo.nope") == {}
    assert set(_plan(spark, [("s1", 1804890536, 4)], table_name="DB1.dbo.t]1 ")) == {(10, 1),
                                                                                     (10, 2)}


def test_audit_log_from_starts_and_finishes(spark):
    starts = spark.createDataFrame(
        [("r", 1, "s", 1, 2, 1, 1, "o", 40.0, 100, "cmd", dt.datetime(2024, 1, 1, 0, 0, 0, 900000)),
         ("r", 2, "s", 1, 2, 1, 1, "o", 40.0, 100, "cmd", dt.datetime(2024, 1, 1, 0, 0, 5))],
        "run_id string, seq bigint, server_name string, database_id bigint, object_id bigint, "
        "index_id int, partition_number int, object_name string, fragmentation double, "
        "page_count bigint, sql_command string, started_at timestamp_ntz")
    finishes = spark.createDataFrame([("r", 1, dt.datetime(2024, 1, 1, 0, 0, 1, 100000))],
                                     "run_id string, seq bigint, ended_at timestamp_ntz")
    got = {r.seq: r for r in audit_log(starts, finishes).collect()}
    assert got[1].duration_seconds == 1 and got[2].ended_at is None


def test_collect_snapshots_tags_and_keeps_duplicates(spark):
    a = _stats(spark, [{"frag": 1.0}, {"frag": 1.0}]).drop("database_id")
    b = _stats(spark, [{"frag": 2.0}]).drop("database_id")
    out = collect_snapshots(spark, {7: a, 8: b}, a.schema)
    assert sorted(r.database_id for r in out.collect()) == [7, 7, 8]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 2),
                          st.one_of(st.none(), st.floats(0, 100)), st.integers(0, 50)),
                min_size=1, max_size=12),
       st.floats(0, 100), st.floats(0, 100))
def test_properties(spark, rows, lo, hi):
    lo, hi = min(lo, hi), max(lo, hi)
    stats = _stats(spark, [{"obj": o, "part": p, "frag": f, "pages": n} for o, p, f, n in rows])
    low = adv.select_candidates(stats.repartition(3), _dbs(spark), lo)
    high = adv.select_candidates(stats.coalesce(1), _dbs(spark), hi)
    keys_low = [(r.object_id, r.partition_number) for r in low.collect()]
    keys_high = {(r.object_id, r.partition_number) for r in high.collect()}
    assert len(keys_low) == len(set(keys_low))          # one action per work key
    assert keys_high <= set(keys_low)                    # a higher minimum never adds work


def test_global_seq_over_many_buckets(spark):
    from tablecare.functions.ranking import global_seq
    df = spark.range(0, 5000).select((F.col("id") % 97).cast("double").alias("f"),
                                     F.col("id").alias("k"))
    ranked = global_seq(df, [("f", False), ("k", True)], rows_per_bucket=300)
    got = [(r.f, r.k, r.seq) for r in ranked.collect()]
    want = sorted(((f, k) for f, k, _ in got), key=lambda t: (-t[0], t[1]))
    assert sorted(got, key=lambda t: t[2]) == [(f, k, i + 1) for i, (f, k) in enumerate(want)]


def test_dry_run_writes_nothing(spark, sf_dir):
    import os
    from tablecare.jobs import advisor
    from tablecare.session import checkpoint_root

    def snapshot(root):
        return sorted(os.path.join(d, n) for d, _, names in os.walk(root) for n in names)

    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    before = snapshot(local)
    advisor.maintenance_plan(spark, sf_dir).collect()
    advisor.fragmentation_report(spark, sf_dir).collect()
    assert snapshot(local) == before
