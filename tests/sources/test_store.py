from datetime import date
from types import SimpleNamespace

import pytest

from tests.building import make_sale_rows
from tests.comparing import explain_plan, collect_sorted_rows
from waxtally.plans import star
from waxtally.scratch import new_scratch_path, get_scratch_dir, stage, temporary_stages
from waxtally.session import run_concurrently
from waxtally.sources.files import Folder
from waxtally.sources.schemas import ARTISTS, SALES
from waxtally.sources.store import Store, open_tables
from waxtally.sources.tables import Tables


@pytest.fixture
def source(spark, tables_of):
    sales = make_sale_rows(
        ("2025-12-01 10:00", 1),
        ("2025-12-02 00:00", 1),
        ("2025-12-02 23:59:59.999999", 1),
    )
    return Tables(spark, tables_of(sale_facts=sales, artists=[(1, "Moth")]))


def test_batch_is_visible_only_after_commit(spark, source, out_dir):
    batch = Store(spark, out_dir, copy_of=source).begin("more")
    batch.append(SALES, source.sales)
    batch.append(ARTISTS, source.artists)
    assert batch.sales.count() == 6
    assert Store(spark, out_dir, copy_of=source).sales.count() == 3

    batch.commit(sales=3)
    reopened = open_tables(spark, out_dir)
    assert (reopened.sales.count(), reopened.artists.count(), source.sales.count()) == (
        6,
        2,
        3,
    )
    assert collect_sorted_rows(reopened.ledger()) == [(1, "more", {"sales": 3})]


def test_conflicting_commit_is_rejected(spark, out_dir):
    first, second = (Store(spark, out_dir).begin(name) for name in ("first", "second"))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert Store(spark, out_dir).state.batch == "first"


def test_partition_overwrite_preserves_other_partitions(spark, source, out_dir):
    batch = Store(spark, out_dir).begin("days")
    batch.append(SALES, source.sales)
    batch.replace_parts(SALES, source.sales.where("sale_id = 3"))
    batch.replace_parts(SALES, source.sales.where("sale_id = 4"))
    assert collect_sorted_rows(batch.sales.select("sale_id")) == [(1,), (3,)]
    assert collect_sorted_rows(
        batch.read_parts(SALES, [date(2025, 12, 1)]).select("sale_id")
    ) == [(1,)]


def test_date_filter_is_pushed_down_in_both_layouts(spark, source, out_dir):
    batch = Store(spark, out_dir).begin("days")
    batch.append(SALES, source.sales)
    unpartitioned, partitioned = (
        star.sales_on(tables, date(2025, 12, 2)) for tables in (source, batch)
    )
    assert "GreaterThanOrEqual(sale_date,2025-12-02T00:00)" in explain_plan(
        unpartitioned
    )
    assert "PartitionFilters: [isnotnull(sale_day" in explain_plan(partitioned)
    assert (
        collect_sorted_rows(unpartitioned) == collect_sorted_rows(partitioned)
        and unpartitioned.count() == 2
    )


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_stages_removes_only_data_staged_in_context(spark):
    def stage_exists(staged) -> bool:
        return Folder(spark, staged.inputFiles()[0]).exists()

    outer_stage = stage(spark.range(1))
    with temporary_stages(spark):
        inner_stages = [
            stage(outer_stage),
            *run_concurrently(spark, lambda: stage(outer_stage)),
        ]
        assert all(map(stage_exists, inner_stages))
    assert stage_exists(outer_stage) and not any(map(stage_exists, inner_stages))


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)
