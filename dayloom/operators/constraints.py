"""Table specs (types, limits and keys) and operators that validate and conform staged rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.operators.keyed import last_per_key, lookup

MISSING_PARENT = "missing_parent"


@dataclass(frozen=True)
class Field:
    """A column that accepts any value of its data type."""

    name: str
    data_type: str
    required: bool = False

    overflow_kind = None

    def fitted(self) -> str:
        """Return a SQL expression that converts the staged value to its stored form."""
        return f"CAST({self.name} AS {self.data_type})"

    def overflows(self) -> str:
        """Return a SQL predicate for whether storing the value changes it beyond rounding."""
        return "false"


@dataclass(frozen=True, kw_only=True)
class Text(Field):
    """A column whose values are truncated to ``length`` code points."""

    length: int

    overflow_kind = "cut"

    def fitted(self) -> str:
        return f"substring({self.name}, 1, {self.length})"

    def overflows(self) -> str:
        return f"length({self.name}) > {self.length}"


@dataclass(frozen=True, kw_only=True)
class Number(Field):
    """A column whose values are rounded half away from zero to ``scale`` places and clamped."""

    scale: int
    low: Decimal
    high: Decimal

    overflow_kind = "clamped"

    def fitted(self) -> str:
        value, low, high = self.name, self.low, self.high
        clamped = (
            f"CASE WHEN {value} < {low} THEN {low} WHEN {value} <= {high} THEN {value}"
            f" WHEN {value} > {high} AND NOT isnan({value}) THEN {high} END"
        )
        return f"CAST(CAST({clamped} AS decimal(18,{self.scale})) AS {self.data_type})"

    def overflows(self) -> str:
        value = self.name
        tolerance = Decimal(5).scaleb(-self.scale - 1)
        out_of_range = (
            f"{value} <= {self.low - tolerance} OR {value} >= {self.high + tolerance}"
        )
        return f"({out_of_range}) AND NOT isnan({value})"


def text(name: str, length: int | None = None, required: bool = False) -> Field:
    """Create a string field, truncated to ``length`` code points if specified."""
    if length is None:
        return Field(name, "string", required)
    return Text(name, "string", required, length=length)


def decimal_field(name: str, precision: int, scale: int) -> Field:
    """Create a decimal field clamped to the range of its precision and scale."""
    high = Decimal(10**precision - 1).scaleb(-scale)
    return Number(
        name, f"decimal({precision},{scale})", scale=scale, low=-high, high=high
    )


def unsigned_field(name: str, bits: int, required: bool = False) -> Field:
    """Create an unsigned integer field clamped to ``[0, 2**bits - 1]``."""
    return Number(
        name, "int", required, scale=0, low=Decimal(0), high=Decimal(2**bits - 1)
    )


@dataclass(frozen=True)
class TableSpec:
    """A table with primary key ``key``. Key columns are required, and never truncated or clamped.

    ``partition`` is the SQL expression for a row's storage partition and must derive from the key.
    ``order`` lists the staged columns used to pick the latest row when deduplicating by key.
    ``parent`` defines a foreign key: each row must match a parent row on the parent's key columns.
    ``version`` columns, if any, are stored, and a row is never replaced by an older version.
    """

    name: str
    key: tuple[Field, ...]
    values: tuple[Field, ...]
    partition: str
    order: tuple[str, ...] = ()
    parent: TableSpec | None = None
    version: tuple[Field, ...] = ()

    @property
    def fields(self) -> tuple[Field, ...]:
        return (*self.key, *self.version, *self.values)

    @property
    def required(self) -> tuple[Field, ...]:
        return (*self.key, *(field for field in self.values if field.required))

    @property
    def key_names(self) -> list[str]:
        return names(self.key)

    @property
    def value_names(self) -> list[str]:
        return names(self.values)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def ancestors(self) -> int:
        return 1 + self.parent.ancestors if self.parent else 0

    def field(self, name: str) -> Field:
        return next(field for field in self.fields if field.name == name)

    def only(self, *columns: str) -> TableSpec:
        """Return a copy with value fields pruned to the required ones and ``columns``."""
        values = tuple(
            field for field in self.values if field.required or field.name in columns
        )
        return replace(self, values=values)

    def versioned_by(self, **columns: str) -> TableSpec:
        """Return a copy versioned and ordered by lineage columns, given as ``name=data_type``."""
        version = tuple(Field(name, data_type) for name, data_type in columns.items())
        return replace(self, version=version, order=tuple(columns))


def names(fields: Sequence[Field]) -> list[str]:
    return [field.name for field in fields]


def group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Group tables by dependency depth. Tables at the same depth can be loaded in parallel."""
    get_depth = attrgetter("ancestors")
    return [
        list(group) for _, group in groupby(sorted(specs, key=get_depth), get_depth)
    ]


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select only the declared columns, casting, truncating, rounding and clamping as needed."""
    return df.selectExpr(*(f"{field.fitted()} AS {field.name}" for field in fields))


def with_rejection_reasons(
    staged: DataFrame,
    spec: TableSpec,
    parents: DataFrame | None = None,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``reasons``: comma-separated rejection reasons, or an empty string for valid rows.

    A reason is the name of a required column that is null, :data:`MISSING_PARENT` if ``parents``
    has no matching row, or the name of any entry in ``rules`` that evaluates to true.
    """
    violations = {field.name: F.isnull(field.name) for field in spec.required}
    if parents is not None:
        join_keys = spec.parent.key_names
        staged = lookup(
            staged,
            parents.select(*join_keys, F.lit(True).alias("_has_parent")),
            join_keys,
        )
        violations[MISSING_PARENT] = F.isnull("_has_parent")
    violations.update(rules or {})
    reasons = F.concat_ws(
        ",", *(F.when(rule, reason) for reason, rule in violations.items())
    )
    return staged.withColumn("reasons", reasons).drop("_has_parent")


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation in :func:`with_rejection_reasons`."""
    return validated.filter("reasons = ''")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation in :func:`with_rejection_reasons`."""
    return validated.filter("reasons <> ''")


def latest_accepted_rows(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest accepted row for each key, leaving staged values unchanged."""
    columns = dict.fromkeys([*names(spec.fields), *spec.order])
    accepted = accepted_rows(validated).select(*columns)
    return (
        last_per_key(accepted, spec.key_names, spec.order) if spec.order else accepted
    )


def simulate_load(
    staged: DataFrame, spec: TableSpec, parents: DataFrame | None = None
) -> DataFrame:
    """Return the result of loading ``staged`` into an empty table, without writing anything."""
    return conform_to_schema(
        latest_accepted_rows(with_rejection_reasons(staged, spec, parents), spec),
        spec.fields,
    )


def find_overflow_candidates(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Return staged rows with an overflowing value, plus any rows that could supersede them."""
    predicates = [
        f"({field.overflows()})" for field in spec.values if field.overflow_kind
    ]
    overflowing = staged.filter(" OR ".join(predicates) or "false")
    keys = spec.key_names
    return (
        lookup(staged, overflowing.select(*keys).distinct(), keys, "left_semi")
        if spec.order
        else overflowing
    )


def overflows(df: DataFrame, spec: TableSpec, by: Sequence[str]) -> DataFrame:
    """Return a row of ``by``, ``column_name`` and ``kind`` per clamped or truncated value."""
    cases = ", ".join(
        f"IF({field.overflows()}, ('{field.name}', '{field.overflow_kind}'), NULL)"
        for field in spec.values
        if field.overflow_kind
    )
    overflows_sql = (
        f"CAST(array({cases}) AS array<struct<column_name: string, kind: string>>)"
    )
    return df.select(*by, F.inline(F.expr(overflows_sql))).filter("kind IS NOT NULL")
