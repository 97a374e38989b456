from __future__ import annotations

import json
import re
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, raise_error

from tallychain.functions.text import to_json_array
from tallychain.jobs.charts import MAX_SCAM_ELEMENTS
from tallychain.session import clone_session
from tallychain.storage import keyed
from tallychain.storage.runs import FORMATS, RunFolder
from tallychain.storage.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_large,
    materialize_result,
    scratch_scope,
    get_checkpoint_folder,
)
from tallychain.storage.table import Table
from tallychain.streaming.arrivals import deduplicate_arrivals
from tests.support import get_physical_plan, collect_sorted_rows, make_parquet_df


def create_monthly_df(spark, *rows):
    return make_parquet_df(spark, rows, "month string, n long")


def with_failing_column(df):
    return df.withColumn("n", raise_error(lit("stopped")).cast("long"))


def input_files_exist(df) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


class TestTable:
    def test_append_is_idempotent_per_batch_id(self, spark, tmp_path):
        for batch_id in ("a", "b", "a"):
            Table(spark, str(tmp_path)).append(
                create_monthly_df(spark, (batch_id, 1)), batch_id
            )
        table = Table(spark, str(tmp_path))
        assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]
        assert table.applied_batches() == ["a", "b"]

    def test_replace_overwrites_only_selected_partitions(self, spark, tmp_path):
        table = Table(spark, str(tmp_path), ["month"])
        table.replace(
            create_monthly_df(spark, ("2017-01", 1), ("2017-02", 2), ("2017-03", 3))
        )
        january_files = table.read(month={"2017-01"}).inputFiles()
        table.replace(
            create_monthly_df(spark, ("2017-02", 20)),
            "fix",
            month={"2017-02", "2017-03"},
        )
        assert collect_sorted_rows(table.read()) == [("2017-01", 1), ("2017-02", 20)]
        assert table.read(month={"2017-01"}).inputFiles() == january_files
        assert [folder[-7:] for folder in table.superseded_folders()] == [
            "2017-02",
            "2017-03",
        ]

    def test_failed_write_leaves_table_unchanged(self, spark, tmp_path):
        table = Table(spark, str(tmp_path))
        df = create_monthly_df(spark, ("2017-01", 1))
        table.replace(df, "first")
        with pytest.raises(PySparkException):
            table.replace(with_failing_column(df), "second")
        assert (collect_sorted_rows(table.read()), table.applied_batches()) == (
            [("2017-01", 1)],
            ["first"],
        )

    def test_empty_table_preserves_schema(self, spark, tmp_path):
        table = Table(spark, str(tmp_path), ["month"])
        with pytest.raises(FileNotFoundError):
            table.read()
        table.replace(create_monthly_df(spark))
        assert (table.read().columns, table.read().count()) == (["month", "n"], 0)


class TestRunFolder:
    @pytest.mark.parametrize("file_format", FORMATS)
    def test_results_round_trip_unchanged(self, spark, tmp_path, file_format):
        texts = [
            None,
            "",
            " ",
            " a ",
            "\tb",
            '"',
            '""',
            '"a"',
            "a\\",
            '\\"',
            "a,b",
            "null",
            "\\N",
        ]
        texts += ["#c", "é😀", "text", "\x00d", "\ufeffe"]
        rows = [(text, Decimal(10**38 - 1 - index)) for index, text in enumerate(texts)]
        result_df = make_parquet_df(spark, rows, "text string, total decimal(38,0)")
        run = RunFolder(spark, str(tmp_path), "run")
        run.write(result_df, "full", file_format)
        run.write(result_df.limit(0), "empty", file_format)
        assert collect_sorted_rows(
            run.read("full", file_format)
        ) == collect_sorted_rows(result_df)
        assert run.read("empty", file_format).dtypes == result_df.dtypes
        assert run.read("empty", file_format).isEmpty()
        assert {part.suffix for part in tmp_path.rglob("part-*")} == {f".{file_format}"}

    def test_partial_result_is_unreadable_until_rewritten(self, spark, tmp_path):
        run = RunFolder(spark, str(tmp_path), "run")
        df = create_monthly_df(spark, ("2017-01", 1))
        with pytest.raises(PySparkException):
            run.write(with_failing_column(df), "report")
        df.write.parquet(f"{tmp_path}/run/parquet/report")
        with pytest.raises(FileNotFoundError):
            run.read("report")
        run.write(df, "report")
        assert collect_sorted_rows(run.read("report")) == [("2017-01", 1)]

    def test_json_array_limit_is_applied_after_sorting(self, spark, tmp_path):
        run = RunFolder(spark, str(tmp_path), "run")
        run.write_json_array(
            spark.range(500), "top", to_json_array("id"), [desc("id")], 12
        )
        run.write_json_array(spark.range(0), "none", to_json_array("id"), ["id"], 12)
        assert json.loads((tmp_path / "run/top.json").read_text()) == [
            [499 - n] for n in range(12)
        ]
        assert json.loads((tmp_path / "run/none.json").read_text()) == []

    @pytest.mark.parametrize("rows", [2_000, 2_001])
    def test_json_array_truncation_is_logged(self, spark, tmp_path, caplog, rows):
        run = RunFolder(spark, str(tmp_path), "run")
        run.write_json_array(
            spark.range(rows), "scam", to_json_array("id"), ["id"], MAX_SCAM_ELEMENTS
        )
        assert len(json.loads((tmp_path / "run/scam.json").read_text())) == 2_000
        assert ("only the first 2000 rows" in caplog.text) == (rows > 2_000)

    def test_run_ids_are_safe_folder_names(self, spark, tmp_path):
        assert re.fullmatch(r"\d{8}T\d{6}Z", RunFolder(spark, str(tmp_path)).run_id)
        for run_id in ("", "..", "a/b", "12:30", "_hidden"):
            with pytest.raises(ValueError):
                RunFolder(spark, str(tmp_path), run_id)


class TestKeyedTable:
    @staticmethod
    def totals(session, folder):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("n").alias("n"))

        return keyed.KeyedTable(session, str(folder), ["key"], sum_by_key)

    @staticmethod
    def ones(session, num_rows):
        return session.range(num_rows).selectExpr("id AS key", "1L AS n")

    def test_stored_rows_are_never_shuffled_even_without_broadcasts(
        self, cluster, tmp_path
    ):
        table = self.totals(cluster, tmp_path / "it's here")
        for batch_id in ("a", "b", "a"):
            table.append(self.ones(cluster, 50), batch_id)
        assert collect_sorted_rows(table.read()) == [(key, 2) for key in range(50)]
        assert "Exchange" not in get_physical_plan(table.read())

        batch_df = make_parquet_df(
            cluster, [(49, 0, 1), (50, 0, 2)], "key long, loaded_at long, line_id long"
        )
        new_df = deduplicate_arrivals(batch_df, table)
        assert get_physical_plan(new_df).count(
            "Exchange"
        ) == 1 and "Bucketed: true" in get_physical_plan(new_df)
        assert (
            collect_sorted_rows(new_df) == [(50, 2)]
            and cluster.catalog.listTables() == []
        )

    def test_unbucketed_or_fragmented_table_is_compacted(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed, "_MIN_FOLDERS_TO_COMPACT", 3)
        Table(spark, str(tmp_path)).append(self.ones(spark, 1), "plain")
        table = self.totals(spark, tmp_path)
        for batch_id in "abc":
            table.append(self.ones(spark, 1), batch_id)
        assert collect_sorted_rows(table.versions()) == [(0, 1), (0, 3)]
        assert table.applied_batches() == ["plain", *"abc"]


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    parent = spark.newSession()
    parent.conf.set("fs.example.endpoint", "somewhere")
    clone = clone_session(parent, {"spark.sql.shuffle.partitions": "3"})
    assert clone.conf.get("fs.example.endpoint") == "somewhere"
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (clone, parent)
    ] == ["3", "8"]


class TestScratch:
    def test_materialized_result_survives_cleanup_of_intermediate_tables(self, spark):
        intermediate_dfs = []

        def compute():
            intermediate_dfs.append(materialize_large(spark.range(3).repartition(2)))
            return intermediate_dfs[0]

        assert materialize_result(spark, compute).count() == 3
        assert not any(
            Path(urlparse(file).path).exists()
            for file in intermediate_dfs[0].inputFiles()
        )

    def test_tables_are_stored_in_checkpoint_folder_until_scope_exits(self, spark):
        unscoped_df = materialize(spark.range(1))
        with scratch_scope(spark):
            scoped_df = materialize(spark.range(1))
            assert input_files_exist(scoped_df)
        assert not input_files_exist(scoped_df) and input_files_exist(unscoped_df)
        assert all(
            urlparse(get_checkpoint_folder(spark)).path in uri
            for uri in unscoped_df.inputFiles()
        )

    def test_iteration_checkpoint_keeps_only_latest_table(self, spark):
        checkpoint = IterationCheckpoint()
        first_df = checkpoint.save(spark.range(2))
        second_df = checkpoint.save(first_df.select((col("id") + 1).alias("id")))
        assert collect_sorted_rows(second_df) == [(1,), (2,)] and not input_files_exist(
            first_df
        )

    def test_cluster_requires_shared_checkpoint_folder(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
        configured_session = SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
        )
        assert get_checkpoint_folder(configured_session) == "hdfs:///work"
