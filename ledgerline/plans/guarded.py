"""Run specs' own functions inside tasks, with every call guarded.

A step's function comes as source text.  A call that raises, or returns a value that the declared
type cannot hold, marks its row as bad instead of ending the job, so one tenant's fault never
stops another's run.

A batch of rows keeps each column as distinct values and a code per row: a function runs once for
each distinct text, and specs that share steps share the results.  This relies on functions that
give the same result for the same value, as Spark does for its own user functions.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from ledgerline.functions.columns import DATE_PATTERN, DATE_SENTINEL

_WHOLE = {T.ByteType: 7, T.ShortType: 15, T.IntegerType: 31, T.LongType: 63}
_PLAIN = {T.BooleanType: bool, T.DoubleType: float, T.BinaryType: (bytes, bytearray), T.DayTimeIntervalType: dt.timedelta,
          T.TimestampType: dt.datetime, T.VariantType: T.VariantVal}
_LARGEST_FLOAT = float(np.finfo(np.float32).max)
_VALID_DATE = re.compile(DATE_PATTERN.replace(r"\z", r"\Z"))


def fits(value, kind: T.DataType) -> bool:
    """Whether a function's non-null result is of the declared type and within its range.

    Types are not converted: a boolean is no number, a whole number no double and a date no timestamp.
    """
    if type(kind) in _WHOLE:
        return isinstance(value, int) and not isinstance(value, bool) and -1 <= value >> _WHOLE[type(kind)] <= 0
    if type(kind) in _PLAIN:
        return isinstance(value, _PLAIN[type(kind)])
    if isinstance(kind, (T.StringType, T.CharType, T.VarcharType)):
        most = getattr(kind, "length", None)
        return (isinstance(value, str) and (most is None or len(value) <= most)
                and not any("\ud800" <= c <= "\udfff" for c in ("" if value.isascii() else value)))
    if isinstance(kind, T.FloatType):
        return isinstance(value, float) and not _LARGEST_FLOAT < abs(value) < float("inf")
    if isinstance(kind, T.DecimalType):
        if not isinstance(value, Decimal) or not value.is_finite():
            return False
        _, digits, exponent = value.normalize().as_tuple() if value else (0, (0,), 0)
        return -exponent <= kind.scale and len(digits) + exponent <= kind.precision - kind.scale
    if isinstance(kind, T.DateType):
        return isinstance(value, dt.date) and not isinstance(value, dt.datetime)
    if isinstance(kind, T.TimestampNTZType):
        return isinstance(value, dt.datetime) and value.tzinfo is None
    if isinstance(kind, T.ArrayType):
        return isinstance(value, (list, tuple)) and all(v is None or fits(v, kind.elementType) for v in value)
    if isinstance(kind, T.MapType):
        return isinstance(value, dict) and all(k is not None and fits(k, kind.keyType) and (v is None or fits(v, kind.valueType))
                                               for k, v in value.items())
    if isinstance(kind, T.StructType):
        values = [value.get(n) for n in kind.names] if isinstance(value, dict) else value
        return (isinstance(values, (list, tuple)) and len(values) == len(kind)
                and all(v is None or fits(v, f.dataType) for v, f in zip(values, kind.fields)))
    return False


def date_rule(value) -> str:
    """The built-in date rule for one value: valid date texts stay, all else becomes the sentinel."""
    return value if isinstance(value, str) and _VALID_DATE.match(value) else DATE_SENTINEL


def to_arrow(values: list, kind: T.DataType) -> list:
    """Values as Arrow takes them: structs as dictionaries, maps as pairs."""
    def plain(value, kind):
        if value is None:
            return None
        if isinstance(kind, T.StructType):
            fields = [value.get(n) for n in kind.names] if isinstance(value, dict) else value
            return {f.name: plain(v, f.dataType) for f, v in zip(kind.fields, fields)}
        if isinstance(kind, T.ArrayType):
            return [plain(v, kind.elementType) for v in value]
        if isinstance(kind, T.MapType):
            return [(plain(k, kind.keyType), plain(v, kind.valueType)) for k, v in value.items()]
        return value
    return [plain(v, kind) for v in values] if isinstance(kind, (T.StructType, T.ArrayType, T.MapType)) else values


@dataclass(frozen=True)
class GuardedStep:
    """A step as tasks run it: a function of its module's text ``source``, or a built-in one."""

    name: str
    source: str | Callable
    returns: str  # a schema in JSON whose one column has the declared type
    features: tuple[str, ...]

    @property
    def call(self) -> tuple[str, str | Callable, str]:
        return self.name, self.source, self.returns

    @property
    def kind(self) -> T.DataType:
        return T.StructType.fromJson(json.loads(self.returns)).fields[0].dataType


@dataclass(frozen=True)
class GuardedSpec:
    spec_id: int
    location: str
    steps: tuple[GuardedStep, ...]


_LOADED: dict[tuple, tuple[Callable, T.DataType]] = {}


def _raising(error: BaseException) -> Callable:
    def call(value):
        raise ValueError("the function's module cannot be loaded") from error
    return call


def _load(step: GuardedStep) -> tuple[Callable, T.DataType]:
    """The function and its declared type, loaded once per worker.  A module that fails to load fails every call."""
    if step.call not in _LOADED:
        if callable(step.source):
            function = step.source
        else:
            module = {"__name__": step.name}
            try:
                exec(compile(step.source, f"{step.name}.py", "exec"), module)
                function = module[step.name]
            except (Exception, SystemExit) as error:
                function = _raising(error)
        _LOADED[step.call] = function, step.kind
    return _LOADED[step.call]


@dataclass
class Values:
    """A column of a batch: distinct values, and for every row which one it has."""

    codes: np.ndarray
    distinct: list
    kind: T.DataType | None = None  # the declared type, if a step made these values
    _made: dict = field(default_factory=dict)

    @classmethod
    def of(cls, column: pa.Array) -> Values:
        if pa.types.is_string(column.type):
            coded = column.dictionary_encode(null_encoding="encode")
            return cls(coded.indices.to_numpy(), coded.dictionary.to_pylist())
        values = column.to_pylist()
        if pa.types.is_struct(column.type):  # Functions receive rows, as from Spark.
            row = T.Row(*[f.name for f in column.type])
            values = [None if v is None else row(*v.values()) for v in values]
        return cls(np.arange(len(values)), values)

    def after(self, step: GuardedStep) -> tuple[Values, np.ndarray]:
        """The step's results, null where a call was bad, and which distinct values were bad."""
        if step.call not in self._made:
            function, kind = _load(step)
            results, bad = [], np.zeros(len(self.distinct), bool)
            for i, value in enumerate(self.distinct):
                try:
                    result = function(value)
                    bad[i] = result is not None and not fits(result, kind)
                except (Exception, SystemExit):
                    bad[i] = True
                results.append(None if bad[i] else result)
            self._made[step.call] = Values(self.codes, results, kind), bad
        return self._made[step.call]


def run_steps(steps: tuple[GuardedStep, ...], columns: dict[str, Values], rows: int) -> tuple[int | None, int]:
    """Apply ``steps`` to ``columns`` in place, up to the first one with bad rows: its number and their count.

    Each listed feature is replaced in turn, a repeated one again; absent ones are skipped.
    """
    for number, step in enumerate(steps, 1):
        bad = np.zeros(rows, bool)
        for name in step.features:
            if name in columns:
                columns[name], faults = columns[name].after(step)
                bad |= faults[columns[name].codes]
        if bad.any():
            return number, int(bad.sum())
    return None, 0
