"""Words of many texts, each different word held once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def numbered_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words between ASCII white space, the number of every word in order, and how many each text has.

    Null texts have none.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    text, words = pc.list_parent_indices(parts), pc.list_flatten(parts)
    filled = pc.greater(pc.binary_length(words), 0)  # white space at a text's ends leaves empty parts
    words = words.filter(filled).dictionary_encode()
    sizes = np.bincount(text.filter(filled).to_numpy(zero_copy_only=False), minlength=len(texts))
    different = words.dictionary.cast(pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(different)], different), b" ")[0].as_py()  # faster than one by one
    return joined.split(), words.indices.to_numpy().astype(np.int64), sizes
