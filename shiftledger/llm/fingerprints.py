"""Order MinHash fingerprints, whose similarity decreases with the edit distance between texts.

See Marçais and others, "Locality-sensitive hashing for the edit distance" (2019).

A text is a sequence of symbols, and a k-mer is a symbol plus the k - 1 preceding it. Each k-mer is
hashed with its occurrence number to get a pseudorandom rank. A *slot* selects the few lowest-ranked
k-mers, sorts them by position in the text, and hashes that tuple. Two texts match in a slot only if
they share those k-mers, with the same occurrence numbers and in the same order.

The rank range is partitioned among the slots, as in Li, Owen and Zhang, "One Permutation Hashing"
(2012), so extra slots need no extra passes. Only Spark expressions are used, with no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shiftledger.functions.search import count_below
from shiftledger.sources.workspace import unique_name

# Both patterns tokenize the entire text and emit an end-of-text symbol. Words include trailing
# whitespace. Many scripts from the Thai block onward have no spaces, so each such character is a word.
WORD_PATTERN = r"(?s)[\x21-෿]++\s*+|.|\z"
CHARACTER_PATTERN = r"(?s).|\z"

SLOT_DIGITS = 8
EMPTY_SLOT = "-" * SLOT_DIGITS

# Each k-mer is packed into a long: hash or rank in the high 32 bits, position in the low 32 bits.
_POSITION_MASK = (1 << 32) - 1

_SYMBOLS, _KMERS, _GROUPED, _RANKED = map(
    unique_name, ("symbols", "kmers", "grouped", "ranked")
)


@dataclass(frozen=True)
class OrderMinHash:
    """Parameters of an Order MinHash sketch.

    A sketch has ``slots`` tuples of ``tuple_size`` k-mers. Each k-mer spans ``k`` matches of the
    regex ``symbol``.
    """

    k: int = 5
    tuple_size: int = 2
    slots: int = 32
    symbol: str = WORD_PATTERN

    def __post_init__(self):
        if min(self.k, self.tuple_size, self.slots) < 1:
            raise ValueError("all sizes of a fingerprint must be positive")


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    sketch: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a fingerprint of the full ``text_col`` as ``output_col``, with eight characters per slot.

    Equal texts have equal fingerprints. A null text is treated as empty, so its only k-mer is the
    end-of-text symbol. Rank ties are broken by earliest position. All rows and other columns are
    preserved, and empty input gives empty output. A task needs about 200 bytes per symbol of the
    text it is currently processing.
    """
    symbols = regexp_extract_all(coalesce(text_col, lit("")), lit(sketch.symbol), 0)

    def encode_kmer(symbol: Column, position: Column) -> Column:
        preceding = (get(_SYMBOLS, position - lag) for lag in range(1, sketch.k))
        return _entry(xxhash64(symbol, *preceding), position)

    # Each step is used several times, so Spark keeps it as a column and computes it only once.
    steps = {
        _SYMBOLS: transform(symbols, lambda symbol: xxhash64(symbol)),
        _KMERS: transform(_SYMBOLS, encode_kmer),
        _GROUPED: sort_array(_KMERS),
        _RANKED: sort_array(transform(_GROUPED, _rank_occurrence)),
    }
    for name, column in steps.items():
        docs = docs.withColumn(name, column)
    return docs.withColumn(output_col, _signature(sketch)).drop(*steps)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching slots among those non-empty in either fingerprint.

    This estimates the probability that a tuple sampled from the k-mers of both texts occurs in
    both, in the same order. It is 1 for equal texts, and null if either fingerprint is null.
    """
    left_slots, right_slots = (
        regexp_extract_all(column, lit(f".{{{SLOT_DIGITS}}}"), 0)
        for column in (left, right)
    )
    matches = zip_with(
        left_slots, right_slots, lambda a, b: when(a != b, 0).when(a != EMPTY_SLOT, 1)
    )
    non_empty = array_compact(matches)
    return try_divide(array_size(array_remove(non_empty, 0)), array_size(non_empty))


def _entry(key: Column, position: Column) -> Column:
    return key.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _rank_occurrence(entry: Column, index: Column) -> Column:
    """Rank a k-mer's first occurrence by its hash, and rehash repeats with their occurrence number.

    Relies on the sort having made a k-mer's occurrences adjacent and ordered by position.
    """
    kmer = entry.bitwiseAND(~_POSITION_MASK)
    occurrence = index - count_below(col(_GROUPED), kmer)
    rehashed = _entry(xxhash64(kmer, occurrence), entry.bitwiseAND(_POSITION_MASK))
    return when(get(_GROUPED, index - 1) >= kmer, rehashed).otherwise(entry)


def _signature(sketch: OrderMinHash) -> Column:
    edges = [
        ((slot << 32) // sketch.slots << 32) - (1 << 63)
        for slot in range(sketch.slots + 1)
    ]
    lower_bounds = array(*(lit(edge).cast("long") for edge in edges[:-1]))
    upper_bounds = array(*(lit(edge - 1).cast("long") for edge in edges[1:]))
    starts = transform(lower_bounds, lambda bound: count_below(col(_RANKED), bound))

    def hash_slot(start: Column, upper_bound: Column) -> Column:
        candidates = array(*(get(_RANKED, start + i) for i in range(sketch.tuple_size)))
        selected = F.filter(candidates, lambda entry: entry <= upper_bound)
        positions = transform(
            selected, lambda entry: entry.bitwiseAND(_POSITION_MASK).cast("int")
        )
        tuple_hash = aggregate(
            sort_array(positions),
            lit(None).cast("long"),
            lambda acc, position: xxhash64(
                acc, get(_KMERS, position).bitwiseAND(~_POSITION_MASK)
            ),
        )
        digits = lpad(F.hex(shiftrightunsigned(tuple_hash, 32)), SLOT_DIGITS, "0")
        return coalesce(digits, lit(EMPTY_SLOT))

    return lower(array_join(zip_with(starts, upper_bounds, hash_slot), ""))
