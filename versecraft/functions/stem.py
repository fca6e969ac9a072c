"""Porter2 stemming of token arrays as an Arrow-batched UDF.

Tokens follow a Zipf law, so each different token of a batch is stemmed once, and each
Python worker keeps a bounded memo of stems it has already computed.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from versecraft.functions.porter2 import stem

_stem_cached = lru_cache(maxsize=1 << 18)(stem)


def _stem_lists(tokens: pa.Array) -> pa.Array:
    coded = pc.dictionary_encode(tokens.flatten())
    stems = pa.array([_stem_cached(t) for t in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)
    ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(tokens), 0))
    return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], ends.type), ends]), stems, mask=tokens.is_null())


@F.arrow_udf(ArrayType(StringType()))
def _stem_arrays(tokens: pa.Array) -> pa.Array:
    return _stem_lists(tokens)


def stem_tokens(c: Column | str) -> Column:
    """Replace each token of an array by its Porter2 stem; order and repeats stay."""
    return _stem_arrays(F.col(c) if isinstance(c, str) else c)
