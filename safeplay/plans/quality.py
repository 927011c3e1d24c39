"""Table contracts: the database limits of the published tables.

``violations`` counts the rows breaking each rule of a table in one pass (a
single aggregate of conditional counts) plus one grouped count for key
uniqueness.  ``flag_violations`` marks each row with the first rule it
breaks, so a refresh can publish the clean rows and quarantine the others.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safeplay.schemas import CONTRACTS, TableContract
from safeplay.session import stored

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "violating_rows"]


def _row_rules(contract: TableContract, columns):
    """(rule, column_name, condition) for every row-level rule of a contract."""
    rules = []
    for c in contract.key + [c for c in contract.not_null if c not in contract.key]:
        if c in columns:
            rules.append(("not_null", c, F.col(c).isNull()))
    for c, n in contract.max_length.items():
        if c in columns:
            rules.append(("max_length", c, F.coalesce(F.length(c) > n, F.lit(False))))
    for c in contract.int_columns:
        if c in columns:
            rules.append(("int_range", c, F.coalesce((F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX),
                                                     F.lit(False))))
    return rules


def _with_key_count(df: DataFrame, contract: TableContract) -> DataFrame:
    """Add ``key_rows``: how many rows share this row's key value, null if it
    is the only one.  Only repeated keys are stored and joined back; they are
    few as a rule, and Spark then sends them to the rows and moves no row."""
    counts = stored(df.groupBy(*contract.key).agg(F.count(F.lit(1)).alias("key_rows")).where("key_rows > 1"), "repeated_keys")
    keyed = df.join(counts, [df[k].eqNullSafe(counts[k]) for k in contract.key], "left")
    return keyed.select(df["*"], counts["key_rows"])


def violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per (rule, column) with violating rows above 0.

    One pass: rows are grouped by key with the per-rule counts summed in the
    same (partial, map-side) aggregation, then the groups are summed; a key
    holding many rows costs one row per task before the shuffle."""
    rules = _row_rules(contract, df.columns)
    per_key = df.groupBy(*contract.key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(cond, 1)).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dup"),
        *[F.coalesce(F.sum(f"r{i}"), F.lit(0)).alias(f"r{i}") for i in range(len(rules))])
    entries = [F.struct(F.lit("unique").alias("rule"), F.lit(",".join(contract.key)).alias("column_name"),
                        F.col("dup").cast("bigint").alias("violating_rows"))]
    entries += [F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                         F.col(f"r{i}").cast("bigint").alias("violating_rows"))
                for i, (rule, col, _) in enumerate(rules)]
    out = totals.select(F.explode(F.array(*entries)).alias("v")).select("v.*")
    return (out.where(F.col("violating_rows") > 0)
            .select(F.lit(contract.name).alias("table_name"), "rule", "column_name", "violating_rows"))


def table_contract_violations(tables: dict) -> DataFrame:
    """Violations of all given published tables (name -> DataFrame)."""
    return reduce(DataFrame.unionByName,
                  [violations(df, CONTRACTS[name]) for name, df in tables.items()])


def flag_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Add ``broken_rule``: the first rule the row breaks ('unique' for every
    row of a duplicated key), or null for a publishable row."""
    keyed = _with_key_count(df, contract)
    rules = [("unique", ",".join(contract.key), F.col("key_rows") > 1)] + _row_rules(contract, df.columns)
    expr = None
    for rule, col, cond in rules:
        label = F.lit(f"{rule}:{col}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return keyed.withColumn("broken_rule", expr).drop("key_rows")




def dimension_conflicts(dimensions: dict, name_conflicts=("place_types",)) -> DataFrame:
    """Codes with several names, and (for ``name_conflicts``) names with
    several codes.  ``dimensions`` maps a dimension name to
    (DataFrame, code column, name column); dimension tables are code lists,
    so the sorted value lists per code are small."""
    parts = []
    for dim, (df, code, name) in dimensions.items():
        for kind, value, other in (("code", code, name), ("name", name, code)):
            if kind == "name" and dim not in name_conflicts:
                continue
            grouped = df.groupBy(F.col(value).alias("value")).agg(
                F.array_sort(F.collect_set(other)).alias("others"))
            parts.append(grouped.where(F.size("others") > 1).select(
                F.lit(dim).alias("dimension"), F.lit(kind).alias("kind"), "value",
                F.size("others").cast("bigint").alias("n"), "others"))
    return reduce(DataFrame.unionByName, parts)
