"""Comparing names that are spelt differently."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def comparable_name(name: str) -> str:
    """name in lower case, without accents, each run of white space as one space and none at the ends."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    return _SPACES.sub(" ", plain).strip(" ")


def comparable(column: str) -> Column:
    """comparable_name of a string column; NULL stays NULL. Python sees each spelling once per batch."""
    import trilha

    cloudpickle.register_pickle_by_value(trilha)  # so that executors need no installed copy

    def fold(names: pa.Array) -> pa.Array:
        spelt = names.dictionary_encode()
        folded = pa.array([None if n is None else comparable_name(n) for n in spelt.dictionary.to_pylist()], pa.string())
        return folded.take(spelt.indices)

    return F.arrow_udf(fold, "string")(column)
