"""Row-level validation rules and data quality checks for fact tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from starloom.functions.names import quoted
from starloom.functions.text import concat_matching_names

# Maximum fraction of dimension lookups that may be unresolved before a fact load is aborted.
MAX_UNRESOLVED_RATIO = 0.05


@dataclass(frozen=True)
class Rule:
    """A SQL condition on one column that every row should satisfy.

    A row passes only if the condition is true, but counts towards ``issue`` only if it is false:
    a null quantity is rejected without being reported as negative.
    """

    issue: str
    column: str
    condition: str


def required(column: str, issue: str) -> Rule:
    """Build a rule requiring the column to be non-null."""
    return Rule(issue, column, f"{quoted(column)} IS NOT NULL")


def positive(column: str, issue: str) -> Rule:
    """Build a rule requiring the column to be greater than zero."""
    return Rule(issue, column, f"{quoted(column)} > 0")


def max_length(column: str, max_chars: int) -> Rule:
    """Build a rule requiring the column to be null or at most ``max_chars`` code points long."""
    condition = f"coalesce(char_length({quoted(column)}), 0) <= {max_chars}"
    return Rule(f"long_{column}", column, condition)


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true for rows that pass every rule, otherwise false or null."""
    return F.expr(" AND ".join(f"({rule.condition})" for rule in rules) or "true")


def get_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail validation, listing the failing columns in ``failed_columns``."""
    failure_conditions = [
        (rule.column, F.expr(f"({rule.condition}) IS NOT TRUE")) for rule in rules
    ]
    invalid_df = df.where(~passes_rules(rules).eqNullSafe(True))
    return invalid_df.withColumn(
        "failed_columns", concat_matching_names(failure_conditions)
    )


def build_quality_metrics(rules: Sequence[Rule]) -> list[Column]:
    """Build aggregate expressions that count input rows, each issue and valid rows in one pass."""
    return [
        F.count("*").alias("input_rows"),
        *[
            F.expr(f"count_if(NOT ({rule.condition}))").alias(rule.issue)
            for rule in rules
        ],
        count_if(passes_rules(rules)).alias("valid_rows"),
    ]


def count_issues(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``row_count`` of each issue found. A row can count towards several issues."""
    counts_df = df.agg(*build_quality_metrics(rules))
    issues_df = counts_df.unpivot(
        [], [rule.issue for rule in rules], "issue", "row_count"
    )
    return issues_df.where("row_count > 0")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null keys with their row counts, most frequent first."""
    counts_df = df.where(isnotnull(key)).groupBy(key).agg(F.count("*").alias("cnt"))
    return counts_df.where("cnt > 1").orderBy(desc("cnt"), key)


@dataclass(frozen=True)
class QualityReport:
    """Data quality results for a batch of fact rows."""

    input_rows: int
    valid_rows: int
    issues: dict[str, int]
    unresolved: dict[str, int]

    @property
    def unresolved_ratio(self) -> float:
        """Unresolved lookups among valid rows, divided by input rows times dimension count."""
        total_lookups = self.input_rows * len(self.unresolved)
        return sum(self.unresolved.values()) / total_lookups if total_lookups else 0.0


class TooManyUnresolvedKeys(ValueError):
    """Raised to abort a fact load when too many keys are unresolved, suggesting stale dimensions."""

    def __init__(self, report: QualityReport, limit: float):
        super().__init__(
            f"{report.unresolved_ratio:.2%} of the lookups miss, more than {limit:.2%}: "
            f"{report.unresolved}"
        )
        self.inspection = report


def compute_quality_counts(
    df: DataFrame,
    rules: Sequence[Rule],
    dimension_dfs: Mapping[str, DataFrame],
    previous_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Compute a ``row_count`` per metric in `build_quality_metrics` and per unresolved key value.

    ``dimension_dfs`` maps natural key columns to dimensions. Rows are aggregated by key in one
    pass before the dimension joins, so no fact row is shuffled and hot keys cause no skew.
    ``previous_counts_df`` is merged in, excluding keys that now resolve, so previously counted
    rows need not be read again.
    """
    group_cols = ["measure", *dimension_dfs]

    def build_group_key(group_col: str, value: Column) -> Column:
        values = dict.fromkeys(group_cols, lit(None)) | {group_col: value}
        return struct(*[expr.alias(name) for name, expr in values.items()])

    metrics = {rule.issue: F.expr(f"NOT ({rule.condition})") for rule in rules}
    metrics |= {"input_rows": lit(True), "valid_rows": passes_rules(rules)}
    group_keys = [
        when(condition, build_group_key("measure", lit(name)))
        for name, condition in metrics.items()
    ]
    group_keys += [
        when(passes_rules(rules), build_group_key(key, col(key)))
        for key in dimension_dfs
    ]
    exploded_df = df.select(inline(array(*group_keys)), lit(1).alias("row_count"))
    exploded_df = exploded_df.dropna(how="all", subset=group_cols)
    if previous_counts_df is not None:
        exploded_df = exploded_df.unionByName(previous_counts_df)
    counts_df = exploded_df.groupBy(group_cols).agg(
        F.sum("row_count").alias("row_count")
    )
    for key, dimension_df in dimension_dfs.items():
        # Counts for metrics and other keys have a null join key; salt them with a hash to avoid skew.
        salt = when(isnull(key), xxhash64(*group_cols)).otherwise(0).alias("_spread")
        dimension_df = dimension_df.select(
            key, when(isnotnull(key), 0).cast("bigint").alias("_spread")
        )
        counts_df = (
            counts_df.select("*", salt)
            .join(dimension_df, [key, "_spread"], "left_anti")
            .drop("_spread")
        )
    return counts_df.select(*group_cols, "row_count")


def summarize_quality_counts(counts_df: DataFrame) -> QualityReport:
    """Aggregate the output of `compute_quality_counts` into a quality report."""
    keys = counts_df.drop("measure", "row_count").columns
    metric_name = coalesce("measure", *[when(isnotnull(key), key) for key in keys])
    return _build_quality_report(
        dict(counts_df.groupBy(metric_name).sum("row_count").collect()), keys
    )


def summarize_on_write(
    counts_df: DataFrame, rules: Sequence[Rule], write: Callable[[DataFrame], object]
) -> QualityReport:
    """Like `summarize_quality_counts`, but observe the totals while ``write`` stores the counts."""
    keys = counts_df.drop("measure", "row_count").columns
    observation = Observation()
    metric_names = ["input_rows", "valid_rows", *[rule.issue for rule in rules]]
    conditions = {name: col("measure") == name for name in metric_names}
    conditions |= {key: isnotnull(key) for key in keys}
    row_count = col("row_count")
    totals = [
        F.sum(when(condition, row_count)).alias(name)
        for name, condition in conditions.items()
    ]
    write(counts_df.observe(observation, *totals))
    return _build_quality_report(
        {name: total or 0 for name, total in observation.get.items()}, keys
    )


def enforce_unresolved_limit(
    report: QualityReport, limit: float = MAX_UNRESOLVED_RATIO
) -> None:
    """Raise if the unresolved ratio exceeds ``limit``. A ratio equal to the limit passes."""
    if report.unresolved_ratio > limit:
        raise TooManyUnresolvedKeys(report, limit)


def _build_quality_report(totals: dict[str, int], keys: Sequence[str]) -> QualityReport:
    return QualityReport(
        input_rows=totals.pop("input_rows", 0),
        valid_rows=totals.pop("valid_rows", 0),
        unresolved={key: totals.pop(key, 0) for key in keys},
        issues={issue: count for issue, count in sorted(totals.items()) if count},
    )
