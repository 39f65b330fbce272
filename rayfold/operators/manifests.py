"""Parse, validate and merge manifests."""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    split,
    struct,
    when,
)

from rayfold.functions.text import (
    split_csv_line,
    parse_decimal_sql,
    parse_integer_sql,
    strip_carriage_return,
)
from rayfold.operators.joins import fits_broadcast, skew_join
from rayfold.operators.splits import (
    DEFAULT_PREPARATION,
    Preparation,
    has_patient,
    prepare_splits,
)
from rayfold.schema import FINDINGS, MANIFEST, MANIFEST_COLUMNS, N_FINDINGS

MANIFEST_NAMES = ("train", "test")
VALIDATION_RULES = ("no_patient", "repeated_path", "conflicting_labels", "bad_label")

# Columns that identify a row's source line, in order of precedence for conflict resolution.
PROVENANCE_COLUMNS = ("received_at", "delivery_id", "line_no")

# Fast path: common label strings that are accepted without parsing.
_COMMON_LABEL_VALUES = ("", "1.0", "0.0", "-1.0", "1", "0", "-1")


def validate_manifest_schema(manifest_df: DataFrame) -> None:
    """Raise `ValueError` unless column names, types and order match `MANIFEST`; labels are packed by position."""
    expected_dtypes = [
        (column.name, column.dataType.simpleString()) for column in MANIFEST
    ]
    for position, (expected, actual) in enumerate(
        zip_longest(expected_dtypes, manifest_df.dtypes), start=1
    ):
        if expected != actual:
            raise ValueError(
                f"manifest column {position} should be {expected}, but is {actual}"
            )


def union_manifests(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both manifests, adding a leading `manifest` column set to `train` or `test`."""
    train_df, test_df = (
        df.select(lit(name).alias("manifest"), "*")
        for name, df in zip(MANIFEST_NAMES, (train, test))
    )
    return train_df.unionByName(test_df)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add a `status` and the typed manifest columns to each delivered line after the header.

    The status is `blank`, `field_count`, `bad_value` or `ok`; the manifest columns are null unless it is
    `ok`. Each line is checked by itself, so this needs no shuffle and also works on a stream.
    """
    field_exprs = (
        f"try_cast(IF(status = 'ok', nullif(_fields[{index}], ''), NULL) AS {column.dataType.simpleString()})"
        f" AS {column.name}"
        for index, column in enumerate(MANIFEST)
    )
    # Exploding a single-element array blocks predicate pushdown. Otherwise downstream filters would be rewritten
    # in terms of the raw text, splitting and validating each line once per field reference.
    return (
        lines_df.filter("line_no > 1")
        .withColumn("_line", strip_carriage_return("line_text"))
        .withColumn("_fields", split_csv_line(col("_line")))
        .withColumn("status", explode(array(_line_status())))
        .selectExpr(*lines_df.columns, "status", *field_exprs)
    )


def _line_status() -> Column:
    age = f"_fields[{MANIFEST_COLUMNS.index('age')}]"
    labels = f"slice(_fields, {MANIFEST_COLUMNS.index(FINDINGS[0]) + 1}, {N_FINDINGS})"
    is_valid_age = f"{age} = '' OR {parse_integer_sql(age)} IS NOT NULL"
    is_valid_label = (
        f"text IN {_COMMON_LABEL_VALUES} OR abs({parse_decimal_sql('text')}) IN (0, 1)"
    )
    return expr(f"""
        CASE
            WHEN coalesce(_line, '') = '' THEN 'blank'
            WHEN size(_fields) != {len(MANIFEST)} THEN 'field_count'
            WHEN _fields[0] != '' AND ({is_valid_age}) AND forall({labels}, text -> {is_valid_label}) THEN 'ok'
            ELSE 'bad_value'
        END""")


def rejection_reason() -> Column:
    """Return why a parsed line cannot be assigned to a split (its status or `no_patient`), or null if it is valid."""
    return when(col("status") != "ok", col("status")).when(~has_patient(), "no_patient")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that cannot be assigned to a split, with their raw text and rejection `reason`."""
    return parsed_df.select(
        *PROVENANCE_COLUMNS, "line_text", rejection_reason().alias("reason")
    ).filter("reason IS NOT NULL")


def add_null_provenance(prepared_df: DataFrame) -> DataFrame:
    """Add null provenance columns so that prepared rows not from a delivery match the merged table schema."""
    return prepared_df.selectExpr(
        "*",
        "timestamp(NULL) received_at",
        "bigint(NULL) delivery_id",
        "bigint(NULL) line_no",
    )


def prepare_delivered_rows(
    parsed_df: DataFrame, preparation: Preparation = DEFAULT_PREPARATION
) -> DataFrame:
    """Prepare the valid lines and return the latest record per path, in the merged table schema."""
    prepared_df = prepare_splits(parsed_df.filter("status = 'ok'"), preparation)
    return _latest_per_path(
        prepared_df.select(*MANIFEST_COLUMNS, "split", *PROVENANCE_COLUMNS)
    )


def merge_deliveries(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert `prepare_delivered_rows` output into `target_df`; a path's latest record replaces all of its rows.

    Conflicts with previously delivered rows are resolved by provenance, so the merge is idempotent and independent
    of delivery order. If the updated paths fit the broadcast limit, unaffected rows are not shuffled.
    """
    paths_df = updates_df.select("image_path")
    if fits_broadcast(paths_df):
        paths_df = broadcast(paths_df)
        unchanged_df = target_df.join(paths_df, "image_path", "left_anti")
    else:
        unchanged_df = skew_join(target_df, paths_df, "image_path", "left_anti")
    conflicting_df = target_df.filter("delivery_id IS NOT NULL").join(
        paths_df, "image_path", "left_semi"
    )
    return unchanged_df.unionByName(
        _latest_per_path(updates_df.unionByName(conflicting_df))
    )


def _latest_per_path(df: DataFrame) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in ("image_path", *PROVENANCE_COLUMNS)
    ]
    latest_df = df.groupBy("image_path").agg(
        F.max(struct(*PROVENANCE_COLUMNS, *value_cols)).alias("newest")
    )
    return latest_df.select("image_path", "newest.*").select(*df.columns)


def failing_rows(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the rows of both manifests that fail validation, with the violated rules in `broken_rules`."""
    combined_df = union_manifests(train, test)
    duplicate_paths_df = (
        combined_df.filter("image_path IS NOT NULL")
        .groupBy("manifest", "image_path", *FINDINGS)
        .count()
        .groupBy("manifest", "image_path")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_labellings"))
        .filter("n_rows > 1")
    )
    has_invalid_train_label = " OR ".join(
        f"{name} NOT IN (1, 0, -1)" for name in FINDINGS
    )
    has_invalid_test_label = " OR ".join(
        f"{name} IS NULL OR {name} NOT IN (1, 0)" for name in FINDINGS
    )
    violations = {
        "no_patient": ~has_patient(),
        "repeated_path": expr("n_rows > 1"),
        "conflicting_labels": expr("n_labellings > 1"),
        "bad_label": expr(
            f"IF(manifest = 'train', {has_invalid_train_label}, {has_invalid_test_label})"
        ),
    }
    broken_rules = split(
        concat_ws(" ", *(when(violations[rule], rule) for rule in VALIDATION_RULES)),
        " ",
    )
    return (
        skew_join(
            combined_df, duplicate_paths_df, "image_path", "left", also_on=["manifest"]
        )
        .filter(greatest(*violations.values()))
        .select(*combined_df.columns, broken_rules.alias("broken_rules"))
    )


def count_failures(
    train: DataFrame, test: DataFrame, failed_df: DataFrame
) -> DataFrame:
    """For each manifest and rule, count the manifest's total rows and the rows in `failed_df` that violate the rule."""
    report_structs = ", ".join(
        f"named_struct('manifest', '{name}', 'rule_name', '{rule}',"
        f" 'n_rows', count_if(manifest = '{name}' AND broken_rules IS NULL),"
        f" 'n_failed', count_if(manifest = '{name}' AND array_contains(broken_rules, '{rule}')))"
        for name in MANIFEST_NAMES
        for rule in VALIDATION_RULES
    )
    return (
        union_manifests(train, test)
        .select("manifest")
        .unionByName(
            failed_df.select("manifest", "broken_rules"), allowMissingColumns=True
        )
        .selectExpr(f"array({report_structs}) AS reports")
        .select(inline("reports"))
    )
