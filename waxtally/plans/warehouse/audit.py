"""Audit the unique, not-null and foreign key constraints that a database would enforce but Parquet does not.

The first pass uses compact hashes to find candidate violations: duplicate keys, duplicate content and orphaned foreign
keys. The second pass fetches the matching rows, so only hashes are shuffled for valid rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    to_json,
    when,
    xxhash64,
)

from waxtally.functions.numbers import zero_if_null
from waxtally.functions.text import DATABASE_EMAIL_PATTERN, is_full_match
from waxtally.operators import literal_frame, union_all
from waxtally.operators.joins import lookup_join
from waxtally.scratch import new_scratch_path, stage_with_metrics
from waxtally.session import run_concurrently
from waxtally.sources import schemas
from waxtally.sources.schemas import Table
from waxtally.sources.store import open_tables
from waxtally.sources.tables import Tables

OFFENDING_ROWS = Table(
    "offending_rows",
    "table_name string, rule_name string, row string, violations bigint",
)
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for a table. All columns are required except the `optional` references and the `flags`."""

    table: Table
    key: tuple[str, ...]
    content: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    email: str | None = None

    @property
    def unique(self) -> dict[str, tuple[str, ...]]:
        """The uniqueness rules, each mapped to the columns that must be unique together."""
        return {"repeated_key": self.key} | (
            {"repeated_content": self.content} if self.content else {}
        )

    def row_rules(self) -> dict[str, Column]:
        """Return the row-level rules, each mapped to a condition that is true when a row violates it."""
        required = [
            name
            for name in self.table.columns
            if name not in self.optional + self.flags
        ]
        rules = {"missing_value": reduce(or_, map(isnull, required))}
        if self.optional:
            rules["null_reference"] = reduce(or_, map(isnull, self.optional))
        if self.parents:
            rules["dangling_reference"] = reduce(
                or_, (col(f"lost_{parent.name}") for parent in self.parents)
            )
        if self.email:
            rules["bad_email"] = col(self.email).isNotNull() & ~is_full_match(
                self.email, DATABASE_EMAIL_PATTERN
            )
        return rules


CONSTRAINTS = (
    Constraints(
        schemas.SALES,
        key=("sale_id",),
        content=("sale_price", "sale_date", "country_id", "release_id"),
        optional=("country_id", "release_id"),
        parents=(schemas.COUNTRIES, schemas.RELEASES),
    ),
    Constraints(
        schemas.RELEASES,
        key=("release_id",),
        content=("release_name", "release_date", "artist_id", "release_type"),
        optional=("artist_id", "release_type"),
        parents=(schemas.ARTISTS,),
    ),
    Constraints(schemas.ARTISTS, key=("artist_id",), content=("artist_name",)),
    Constraints(schemas.GENRES, key=("genre_id",), content=("genre_name",)),
    Constraints(schemas.COUNTRIES, key=("country_id",), content=("country_name",)),
    Constraints(
        schemas.SUBSCRIBERS,
        key=("subscriber_id",),
        content=("subscriber_email",),
        flags=("subscribe_alert", "subscribe_report"),
        email="subscriber_email",
    ),
    Constraints(
        schemas.RELEASE_GENRES,
        key=("release_id", "genre_id"),
        parents=(schemas.RELEASES, schemas.GENRES),
    ),
    Constraints(
        schemas.SUBSCRIBER_GENRES,
        key=("subscriber_id", "genre_id"),
        parents=(schemas.SUBSCRIBERS, schemas.GENRES),
    ),
)


def offending_rows(tables: Tables) -> DataFrame:
    """Return every `row` that violates a rule, as JSON. `violations` can exceed 1 for exact duplicates."""
    (duplicate_hashes, duplicate_metrics), (missing_ids, missing_metrics) = (
        run_concurrently(
            tables.spark,
            lambda: stage_with_metrics(
                _duplicate_fingerprints(tables), tables=collect_set("table_number")
            ),
            lambda: stage_with_metrics(
                _missing_parent_ids(tables), parents=collect_set("parent")
            ),
        )
    )
    missing_ids_by_parent = {
        parent: missing_ids.where(col("parent") == parent)
        for parent in missing_metrics["parents"]
    }
    violations = [
        _invalid_rows(tables, constraints, missing_ids_by_parent)
        for constraints in CONSTRAINTS
    ]
    if constraints_to_check := [
        CONSTRAINTS[index] for index in duplicate_metrics["tables"]
    ]:
        violations.append(
            _duplicate_rows(tables, constraints_to_check, duplicate_hashes)
        )
    return union_all(violations).select(*OFFENDING_ROWS.columns)


def star_integrity_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the offending rows to a new directory and return violation counts per table and rule, including zeros."""
    output = Tables(spark, out_dir or new_scratch_path(spark, "audit"))
    offending_rows(open_tables(spark, data_dir)).write.parquet(
        output.path(OFFENDING_ROWS)
    )

    rules = [
        [spec.table.name, rule]
        for spec in CONSTRAINTS
        for rule in (*spec.unique, *spec.row_rules())
    ]
    all_rules = literal_frame(spark, "rule", rules)
    all_rules = all_rules.select(
        col("rule")[0].alias("table_name"), col("rule")[1].alias("rule_name")
    )
    violations_by_rule = union_all([all_rules, output.read(OFFENDING_ROWS)]).groupBy(
        "table_name", "rule_name"
    )
    return violations_by_rule.agg(zero_if_null(F.sum("violations")).alias("violations"))


def _as_json(columns: Sequence[str]) -> Column:
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def _fingerprint_rows(tables: Tables, constraints: Constraints) -> DataFrame:
    """Return each row once per uniqueness rule, with a hash of that rule's columns."""
    table = constraints.table
    hashes = [
        xxhash64(lit(f"{table.name} {rule}"), *columns)
        for rule, columns in constraints.unique.items()
    ]
    hashes_by_rule = map_from_arrays(lit(list(constraints.unique)), array(*hashes))
    return tables.read(table).select(
        *table.columns, explode(hashes_by_rule).alias("rule_name", "fingerprint")
    )


def _duplicate_fingerprints(tables: Tables) -> DataFrame:
    hashes = union_all(
        _fingerprint_rows(tables, constraints).select(
            lit(index).alias("table_number"), "fingerprint"
        )
        for index, constraints in enumerate(CONSTRAINTS)
    )
    return hashes.groupBy("table_number", "fingerprint").count().where(col("count") > 1)


def _duplicate_rows(
    tables: Tables, constraints_to_check: list[Constraints], duplicate_hashes: DataFrame
) -> DataFrame:
    """Return all but the first row of each duplicate group, comparing by value rather than by hash."""

    def find_candidates(constraints: Constraints) -> DataFrame:
        values = (
            when(col("rule_name") == rule, _as_json(columns))
            for rule, columns in constraints.unique.items()
        )
        return lookup_join(
            _fingerprint_rows(tables, constraints),
            duplicate_hashes,
            "fingerprint",
            "left_semi",
        ).select(
            lit(constraints.table.name).alias("table_name"),
            "rule_name",
            coalesce(*values).alias("values"),
            col(constraints.key[0]).alias("id"),
            _as_json(constraints.table.columns).alias("row"),
        )

    group_keys = ("table_name", "rule_name", "values")
    row_counts = (
        union_all(map(find_candidates, constraints_to_check))
        .groupBy(*group_keys, "id", "row")
        .count()
    )
    # Subtract one from the count of each group's first row. This leaves only the duplicates and avoids ranking.
    first_rows = row_counts.groupBy(*group_keys).agg(
        F.min(struct("id", "row", "count"))["row"].alias("row")
    )
    adjusted_counts = union_all(
        [row_counts, first_rows.withColumn("count", lit(-1))]
    ).groupBy("table_name", "rule_name", "row")
    return adjusted_counts.agg(F.sum("count").alias("violations")).where(
        col("violations") > 0
    )


def _missing_parent_ids(tables: Tables) -> DataFrame:
    """Return each referenced `id` that is missing from its `parent` table."""

    def select_ids(table: Table, parent: Table) -> DataFrame:
        ids = tables.read(table).select(col(parent.columns[0]).alias("id"))
        return ids.withColumns(
            {"parent": lit(parent.name), "own": lit(table is parent)}
        )

    foreign_keys = [
        (constraints.table, parent)
        for constraints in CONSTRAINTS
        for parent in constraints.parents
    ]
    primary_keys = [
        (parent, parent)
        for parent in dict.fromkeys(parent for _, parent in foreign_keys)
    ]
    all_ids = union_all(
        select_ids(table, parent) for table, parent in foreign_keys + primary_keys
    ).dropna()
    return (
        all_ids.groupBy("parent", "id")
        .agg(bool_or("own").alias("stored"))
        .where(~col("stored"))
    )


def _invalid_rows(
    tables: Tables,
    constraints: Constraints,
    missing_ids_by_parent: dict[str, DataFrame],
) -> DataFrame:
    df = tables.read(constraints.table)
    for parent in constraints.parents:
        foreign_key = parent.columns[0]
        flag_column = f"lost_{parent.name}"
        if parent.name in missing_ids_by_parent:
            missing_ids = missing_ids_by_parent[parent.name].select(
                col("id").alias(foreign_key), lit(True).alias(flag_column)
            )
            df = lookup_join(df, missing_ids, foreign_key, "left")
        else:
            df = df.withColumn(flag_column, lit(False))
    violated_rules = array(
        *(
            when(is_violated, rule)
            for rule, is_violated in constraints.row_rules().items()
        )
    )
    return (
        df.withColumn("rule_name", explode(violated_rules))
        .where(col("rule_name").isNotNull())
        .select(
            lit(constraints.table.name).alias("table_name"),
            "rule_name",
            _as_json(constraints.table.columns).alias("row"),
            lit(1).alias("violations"),
        )
    )
