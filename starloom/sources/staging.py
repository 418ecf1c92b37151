"""Typing and validation of loaded records into staging rows.

``check_records`` turns a DataFrame whose columns carry a spec's input names (as text or
as any numeric type) into typed columns plus a rejection reason. Accepted and rejected rows
are two projections of that one lazily defined plan: the accepted branch never computes
the quarantine payload, and the rejected branch never assigns surrogate keys.

Reasons, first applicable wins: ``empty`` and ``malformed`` (set by the JSON parser, see
:mod:`starloom.sources.json_records`), ``missing_required``, ``not_a_number``,
``out_of_range``, ``too_wide``. Nulls never break a rule except a required column's.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.numeric import NUMBER_PATTERN
from starloom.operators.relational import add_surrogate_key
from starloom.session import new_run_dir
from starloom.specs import Column as SpecColumn
from starloom.specs import TableSpec

REASONS = ("empty", "malformed", "missing_required", "not_a_number", "out_of_range", "too_wide")
REASON_COL = "reject_reason"
REASON_COLUMN_COL = "reject_column"
RAW_COL = "raw_record"
DECIMAL_18_MAX = 10**18 - 1


@dataclass
class _Typed:
    """SQL text of one column's typed value and of its rule flags (None: cannot fire)."""

    value: str
    missing: str | None
    not_a_number: str | None
    out_of_range: str | None
    too_wide: str | None


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _type_column(name: str, spec_col: SpecColumn, is_text_source: bool, required: bool) -> _Typed:
    """Typed value and rule flags for one column, as SQL expressions."""
    raw = _quote(name)
    kind = spec_col.kind
    if kind == "text":
        value = raw if is_text_source else f"CAST({raw} AS STRING)"
        too_wide = f"coalesce(octet_length({value}) > {spec_col.width}, false)"
        return _Typed(value, f"({value} IS NULL)" if required else None, None, None, too_wide)

    if kind == "digits":
        text = raw if is_text_source else f"CAST({raw} AS STRING)"
        present = f"({text} IS NOT NULL AND {text} <> '')"
        digits = f"({text} RLIKE '^[0-9]+\\\\z')"
        too_long = f"(length({text}) > {spec_col.max_digits})"
        value = f"CASE WHEN {present} AND {digits} AND NOT {too_long} THEN CAST({text} AS BIGINT) END"
        return _Typed(
            value,
            f"(NOT {present})" if required else None,
            f"coalesce({present} AND NOT {digits}, false)",
            f"coalesce({present} AND {digits} AND {too_long}, false)",
            None,
        )

    # Numbers: text may be blank (treated as null), plain or in exponent notation.
    if is_text_source:
        cleaned = f"(CASE WHEN trim({raw}) = '' THEN NULL ELSE {raw} END)"
        is_number = f"({cleaned} IS NULL OR {cleaned} RLIKE {_sql_string(NUMBER_PATTERN)})"
        whole = f"try_cast(try_cast({cleaned} AS DECIMAL(38,18)) AS BIGINT)"
    else:
        cleaned = raw
        is_number = "true"
        whole = f"try_cast({raw} AS BIGINT)"
    present = f"({cleaned} IS NOT NULL)"
    not_a_number = f"coalesce({present} AND NOT {is_number}, false)" if is_text_source else None
    overflow = [f"({present} AND {is_number} AND {whole} IS NULL)"]
    if kind == "whole":
        overflow.append(f"(abs({whole}) > {DECIMAL_18_MAX})")
    elif spec_col.int_range is not None:
        lo, hi = spec_col.int_range
        overflow.append(f"({whole} < {lo} OR {whole} > {hi})")
    out_of_range = f"coalesce({' OR '.join(overflow)}, false)"
    bad = " OR ".join(x for x in (not_a_number, out_of_range) if x)
    value = f"CASE WHEN NOT ({bad}) THEN CAST({whole} AS {spec_col.sql_type.upper()}) END"
    return _Typed(value, f"(NOT {present})" if required else None, not_a_number, out_of_range, None)


RULES = ("missing_required", "not_a_number", "out_of_range", "too_wide")


def check_records(
    df: DataFrame,
    spec: TableSpec,
    passthrough: tuple[str, ...] = (),
    prior_reason: Column | None = None,
) -> DataFrame:
    """Typed spec columns, the pass-through columns, a reason and the offending column.

    ``df`` must have a column for every input column of ``spec`` (missing keys as null).
    ``prior_reason`` is an earlier verdict (e.g. from JSON framing) that takes precedence.
    The raw values are kept in a struct so the quarantine can show what arrived.

    The checks are written as SQL expressions and applied with ``selectExpr``: a few
    calls into the JVM per plan instead of one per expression node.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    source = df if prior_reason is None else df.withColumn("_prior", prior_reason)

    # Each rule flag is computed once, as its own column; only rules that can fire are kept.
    first = [_quote(p) for p in passthrough]
    flag_cols: dict[str, list[tuple[str, str]]] = {r: [] for r in RULES}
    for c in spec.columns:
        t = _type_column(c.name, c, isinstance(fields[c.name], StringType), c.name in spec.required)
        first.append(f"{t.value} AS {_quote('_v_' + c.name)}")
        for rule, flag in zip(RULES, (t.missing, t.not_a_number, t.out_of_range, t.too_wide)):
            if flag is None:
                continue
            col_name = f"_f_{rule}_{c.name}"
            first.append(f"{flag} AS {_quote(col_name)}")
            flag_cols[rule].append((c.name, col_name))
    first.append(f"named_struct({', '.join(f'{_sql_string(c.name)}, {_quote(c.name)}' for c in spec.columns)}) AS {RAW_COL}")
    if prior_reason is not None:
        first.append("_prior")
    flagged = source.selectExpr(*first)

    reason_terms, where_terms = [], []
    for rule in RULES:
        flags = flag_cols[rule]
        if not flags:
            continue
        any_flag = " OR ".join(_quote(cn) for _, cn in flags)
        which = " ".join(f"WHEN {_quote(cn)} THEN {_sql_string(n)}" for n, cn in flags)
        reason_terms.append(f"WHEN {any_flag} THEN {_sql_string(rule)}")
        where_terms.append(f"WHEN {any_flag} THEN CASE {which} END")
    reason = f"CASE {' '.join(reason_terms)} END" if reason_terms else "CAST(NULL AS STRING)"
    where = f"CASE {' '.join(where_terms)} END" if where_terms else "CAST(NULL AS STRING)"
    if prior_reason is not None:
        reason = f"coalesce(_prior, {reason})"
        where = f"CASE WHEN _prior IS NULL THEN {where} END"

    row = ", ".join(
        [f"{_sql_string(c.name)}, {_quote('_v_' + c.name)}" for c in spec.columns]
        + [f"{_sql_string(REASON_COL)}, {reason}", f"{_sql_string(REASON_COLUMN_COL)}, {where}",
           f"{_sql_string(RAW_COL)}, {RAW_COL}"]
    )
    # The checked row is produced by a one-row generator. A filter on its reason then stays
    # above the generator instead of being pushed down with every rule (and the parse
    # behind them) copied into the filter condition, so each row is checked once.
    return flagged.selectExpr(*[_quote(p) for p in passthrough], f"inline(array(named_struct({row})))")


def accepted_rows(checked: DataFrame, spec: TableSpec, key_offset: int | Column = 0) -> DataFrame:
    """Rows that break no rule, in spec order, with a generated unique key first."""
    rows = checked.where(F.col(REASON_COL).isNull()).select(*spec.input_names)
    if spec.generated_key:
        return add_surrogate_key(rows, spec.generated_key, key_offset)
    return rows


def rejected_rows(checked: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Quarantine: pass-through columns, reason, offending column and the raw record as JSON."""
    return checked.where(F.col(REASON_COL).isNotNull()).select(
        *[F.col(p) for p in passthrough],
        F.col(REASON_COL),
        F.col(REASON_COLUMN_COL),
        F.to_json(F.col(RAW_COL)).alias(RAW_COL),
    )


@dataclass
class Staged:
    """A staging result: the checked plan plus how to read its two outputs."""

    checked: DataFrame
    spec: TableSpec
    passthrough: tuple[str, ...] = ()

    def accepted(self, key_offset: int | Column = 0) -> DataFrame:
        return accepted_rows(self.checked, self.spec, key_offset)

    def rejected(self) -> DataFrame:
        return rejected_rows(self.checked, self.passthrough)

    def stored(self) -> Staged:
        """The same result, checked once and written to a new folder that both outputs read.

        Worth it where parsing costs more than writing, as with JSON. Raw values are kept of
        rejected rows only.
        """
        spark = self.checked.sparkSession
        folder = new_run_dir(spark, f"checked_{self.spec.name}")
        raw = F.when(F.col(REASON_COL).isNotNull(), F.col(RAW_COL))
        self.checked.withColumn(RAW_COL, raw).write.parquet(folder)
        return replace(self, checked=spark.read.schema(self.checked.schema).parquet(folder))


def stage_table(df: DataFrame, spec: TableSpec, passthrough: tuple[str, ...] = ()) -> Staged:
    """Stage an already parsed table (e.g. Parquet) whose columns match the spec by name.

    Columns the input lacks load as null. Matching is exact; use the JSON loaders for
    loosely spelled keys.
    """
    present = set(df.columns)
    cols = [F.col(p) for p in passthrough]
    for c in spec.columns:
        cols.append(F.col(c.name) if c.name in present else F.lit(None).cast("string").alias(c.name))
    return Staged(check_records(df.select(*cols), spec, passthrough), spec, passthrough)
