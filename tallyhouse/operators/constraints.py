"""Data-quality rules that check the constraints Parquet files do not enforce."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StringType

from tallyhouse.functions.text import first_matching_label, is_blank
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.schemas import LONG, TEXT, table_schema
from tallyhouse.sources.tables import create_small_df

Tables = Mapping[str, DataFrame]
RULE_COLUMNS = ("rule", "table_name", "column_name")


@dataclass(frozen=True)
class Rule:
    """A constraint on one column of one table. Rows are identified by the table's first column."""

    name: ClassVar[str]
    table: str
    column: str

    @property
    def labels(self) -> tuple[str, str, str]:
        """The values of ``RULE_COLUMNS`` for this rule."""
        return self.name, self.table, self.column


class RowRule(Rule):
    """A rule evaluated on each row independently. All row rules for a table share one scan."""

    def is_broken(self, df: DataFrame) -> Column:
        raise NotImplementedError


class SetRule(Rule):
    """A rule that compares a row with other rows."""

    def offenders(self, tables: Tables) -> DataFrame:
        raise NotImplementedError


def _is_missing(df: DataFrame, column: str) -> Column:
    is_string = isinstance(df.schema[column].dataType, StringType)
    return is_blank(column) if is_string else isnull(column)


class NotNull(RowRule):
    """Require a value. Blank strings count as missing."""

    name = "NOT_NULL"

    def is_broken(self, df: DataFrame) -> Column:
        return _is_missing(df, self.column)


@dataclass(frozen=True)
class MaxLength(RowRule):
    """Limit a string to ``characters`` code points."""

    name = "LENGTH"
    characters: int

    def is_broken(self, df: DataFrame) -> Column:
        return length(self.column) > self.characters


@dataclass(frozen=True)
class MaxDigits(RowRule):
    """Limit the number of digits before the decimal point to ``digits``."""

    name = "PRECISION"
    digits: int

    def is_broken(self, df: DataFrame) -> Column:
        data_type = df.schema[self.column].dataType
        if (
            isinstance(data_type, DecimalType)
            and data_type.precision - data_type.scale <= self.digits
        ):
            return lit(False)
        limit = 10**self.digits
        return (col(self.column) >= limit) | (col(self.column) <= -limit)


class Unique(SetRule):
    """Require unique values, reporting every row that shares one. Missing values are ignored."""

    name = "UNIQUE"

    def offenders(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        non_missing = df.filter(~_is_missing(df, self.column))
        duplicates = non_missing.groupBy(self.column).count().filter("count > 1")
        return non_missing.join(
            prepare_for_skew_join(duplicates), self.column, "left_semi"
        )


@dataclass(frozen=True)
class ForeignKey(SetRule):
    """Require each non-null value to exist in the first column of the ``parent`` table."""

    name = "ORPHAN"
    parent: str

    def offenders(self, tables: Tables) -> DataFrame:
        parent = tables[self.parent]
        parent_keys = parent.select(col(parent.columns[0]).alias(self.column))
        non_null = tables[self.table].filter(isnotnull(self.column))
        return non_null.join(parent_keys, self.column, "left_anti")


def _rule_label_struct(rule: Rule) -> Column:
    return struct(
        *(lit(v).alias(c) for c, v in zip(RULE_COLUMNS, rule.labels, strict=True))
    )


def violations(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule violation, with ``RULE_COLUMNS`` and the ``row_id``."""

    def format_violations(
        table: str, invalid_rows: DataFrame, labels: Column
    ) -> DataFrame:
        return invalid_rows.select(
            inline(labels), col(tables[table].columns[0]).alias("row_id")
        )

    violation_dfs = []
    row_checks = defaultdict(list)
    for rule in dict.fromkeys(rules):
        if isinstance(rule, RowRule):
            row_checks[rule.table].append(
                (rule.is_broken(tables[rule.table]), _rule_label_struct(rule))
            )
        else:
            violation_dfs.append(
                format_violations(
                    rule.table, rule.offenders(tables), array(_rule_label_struct(rule))
                )
            )
    for table, checks in row_checks.items():
        invalid_rows = tables[table].filter(
            reduce(or_, (is_violated for is_violated, _ in checks))
        )
        labels = array_compact(
            array(*(when(is_violated, label) for is_violated, label in checks))
        )
        violation_dfs.append(format_violations(table, invalid_rows, labels))
    return reduce(DataFrame.union, violation_dfs)


def violation_counts(violations_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the violations of each rule, including rules with none."""
    schema = table_schema(**dict.fromkeys(RULE_COLUMNS, TEXT), violations=LONG)
    zeros = create_small_df(
        violations_df.sparkSession, [(*rule.labels, 0) for rule in rules], schema
    )
    ones = violations_df.select(*RULE_COLUMNS, lit(1))
    return (
        zeros.union(ones)
        .groupBy(*RULE_COLUMNS)
        .agg(F.sum("violations").alias("violations"))
    )


def validate_rows(
    df: DataFrame, rules: Sequence[RowRule]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, the latter with the first failed rule as ``reason``."""
    reason = first_matching_label(
        {f"{rule.name} {rule.column}": rule.is_broken(df) for rule in rules}
    )
    return df.filter(reason.isNull()), df.filter(reason.isNotNull()).withColumn(
        "reason", reason
    )


def profile_tables(tables: Tables) -> DataFrame:
    """Return the data type, row count and null count of every column, in one scan per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                (count("*") - count(column)).alias("null_count"),
            )
            for column, data_type in df.dtypes
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return reduce(
        DataFrame.union, (profile_table(name, df) for name, df in tables.items())
    )
