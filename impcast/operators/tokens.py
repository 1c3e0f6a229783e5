"""Inverted indexes of token lists within one task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# These functions run in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lengths(lists: pa.ListArray) -> np.ndarray:
    """Tokens in each list, 0 for null."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)


def index_tokens(lists: pa.ListArray, asked: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(holders, begins, numbers)``: the places in ``lists`` that hold each token, one token after the
    other, where each token's places begin and the last ones end, and the token numbers of ``asked``, one list after the other."""
    sizes = lengths(lists)
    numbers = pa.concat_arrays([lists.flatten(), asked.flatten()]).dictionary_encode().indices.to_numpy()
    own, others = np.split(numbers, [int(sizes.sum())])
    holders = np.repeat(np.arange(len(lists)), sizes)[np.argsort(own, kind="stable")]
    ends = np.cumsum(np.bincount(own, minlength=numbers.max(initial=-1) + 1))
    return holders, np.concatenate([[0], ends]), others
