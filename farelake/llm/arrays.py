"""Array and regex column expressions that scale to very many elements or matches per row."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_WIDE_ENCODING, WIDE_BYTES = "UTF-32", 4


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """Return the n + 1 prefix aggregates of n values: element i combines the first i values, starting from 0.

    ``combine`` must be associative. Appending to an array copies it, so the scan runs in blocks of about sqrt(n).
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = (sqrt(size(items)) + 8).cast("int")
        return transform(
            sequence(lit(1), size(items) + 1, block_size),
            lambda start: F.slice(items, start, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        zero = lit(0)
        block_offsets = scan(
            transform(blocks, lambda block: aggregate(block, zero, combine)), zero
        )
        scanned = zip_with(
            blocks,
            block_offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, size(block)),
        )
        return array_prepend(flatten(array_compact(scanned)), zero)

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def find_regex_matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)`` structs.

    ``pattern`` must never produce an empty match. Offsets are zero-based, end-exclusive and measured by
    ``length_fn``, in code points by default.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        spans = zip_with(
            matches,
            F.slice(prefix_scan(strides), 2, size(matches)),
            lambda value, end: struct(
                (end - length_fn(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, pattern, 0), add_offsets)


def encode_fixed_width(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so any code point offset can be located in constant time."""
    return encode(make_valid_utf8(text), _WIDE_ENCODING)


def fixed_width_substring(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the code points in ``[start, end)`` from the output of ``encode_fixed_width``."""
    byte_slice = substring(encoded, start * WIDE_BYTES + 1, (end - start) * WIDE_BYTES)
    # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), _WIDE_ENCODING)
