"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A k-mer is a sequence of k consecutive words, tagged with its occurrence number. Each signature slot
selects the few k-mers with the smallest hashes and hashes them in text order. Two texts match in a
slot only if they contain those k-mers in the same order. Replacing, repeating or moving text
therefore lowers the similarity, just as it increases the edit distance.

Instead of hashing every k-mer once per slot, a single hash assigns it to a slot and ranks it there.
Short texts are rehashed in additional rounds to fill their slots, with earlier rounds taking
priority. This costs two sorts of each text's words, using built-in Spark expressions and no
shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.expressions import identifier, text
from txnflow.llm.corpus import WHITESPACE_PATTERN

# Each k-mer is packed into a 64-bit sort key: slot, round, rank and position, from high to low bits.
POSITION_BITS = 28
MIN_RANK_BITS = 16
# Ratio of k-mers assigned to slots to k-mers retained in the signature.
OVERSAMPLING_FACTOR = 4
# Longer words, such as passages without spaces, are split into overlapping character n-grams.
LONG_WORD_BYTES = 48
RUN_CHARS = 6

_POSITION_MASK = f"{2**POSITION_BITS - 1}L"


@dataclass(frozen=True)
class OrderMinHash:
    """Signature parameters: `slots` (a power of two) tuples of `tuple_size` k-mers of `k` words."""

    k: int = 2
    tuple_size: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.k, self.tuple_size) < 1
            or self.slots < 2
            or self.slots.bit_count() != 1
        ):
            raise ValueError(
                "k and tuple_size must be positive, and slots a power of two"
            )
        if self.deal_shift - POSITION_BITS < MIN_RANK_BITS:
            raise ValueError("too many slots, or too long tuples")

    @property
    def dealt(self) -> int:
        return OVERSAMPLING_FACTOR * self.tuple_size * self.slots

    @property
    def slot_shift(self) -> int:
        return 64 - (self.slots - 1).bit_length()

    @property
    def deal_shift(self) -> int:
        return self.slot_shift - (self.dealt - 1).bit_length()


DEFAULT_SCHEME = OrderMinHash()


def with_signature(
    df: DataFrame,
    input_col: str = "text",
    output_col: str = "signature",
    scheme: OrderMinHash = DEFAULT_SCHEME,
) -> DataFrame:
    """Add or replace `output_col` with the signature of each full text, as an array of integers.

    The signature depends only on the words, so identical texts have identical signatures. A text
    with fewer than k words produces a single k-mer of all its words, and null text is treated as
    empty. All rows and other columns are preserved. Words longer than LONG_WORD_BYTES are split
    into overlapping n-grams of RUN_CHARS characters, so that an edit only affects nearby k-mers.
    """
    kmers_col = "_kmers"
    while kmers_col in map(str.lower, (*df.columns, output_col)):
        kmers_col += "_"
    keys = identifier(output_col)
    words = ", ".join(f"get({kmers_col}, i + {offset})" for offset in range(scheme.k))
    starts = f"sequence(0, greatest(size({kmers_col}) - {scheme.k}, 0))"
    # Each step references its input twice, which stops Spark from inlining that input in a lambda.
    steps = [
        (
            kmers_col,
            f"array_remove(split(coalesce({identifier(input_col)}, ''), {text(WHITESPACE_PATTERN)}), '')",
        ),
        (kmers_col, _split_long_words(kmers_col)),
        (kmers_col, f"transform({starts}, i -> xxhash64({words}, {scheme.seed}))"),
        (
            output_col,
            f"sort_array(transform({kmers_col}, (kmer, i) -> kmer & ~{_POSITION_MASK} | i))",
        ),
        (output_col, _hash_with_occurrence(keys)),
        (output_col, _assign_to_slots(keys, scheme)),
        (output_col, _hash_slot_tuples(keys, kmers_col, scheme)),
    ]
    for name, expr in steps:
        df = df.withColumn(name, F.expr(expr))
    return df.drop(kmers_col)


def signature_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of slots in which two signatures match, from 0 to 1."""
    return f"size(array_intersect({left}, {right})) / greatest(size({left}), size({right}))"


def signature_to_hex(signature: str) -> str:
    """Return SQL that formats a signature as a hex string with eight digits per slot."""
    return f"lower(array_join(transform({signature}, slot -> right(hex(slot + {2**40}), 8)), ''))"


def _split_long_words(words: str) -> str:
    is_long = f"octet_length(word) > {LONG_WORD_BYTES}"
    char_ngrams = f"regexp_extract_all(word, '(?s)(?=(.{{{RUN_CHARS}}})).', 1)"
    split_words = f"flatten(transform({words}, word -> IF({is_long}, {char_ngrams}, array(word))))"
    return f"IF(exists({words}, word -> {is_long}), {split_words}, {words})"


def _hash_with_occurrence(keys: str) -> str:
    """Hash each k-mer with its occurrence number.

    Equal k-mers are adjacent in the sorted keys and appear in text order. The occurrence number is
    therefore the distance to the start of their run, which is found by binary search.
    """

    def matches_previous(distance: str) -> str:
        return f"get({keys}, i - ({distance})) >> {POSITION_BITS} <=> key >> {POSITION_BITS}"

    occurrence = f"""IF({matches_previous("1")}, aggregate(
        sequence(int(log2(size({keys}))), 0, -1), 0,
        (back, bit) -> IF({matches_previous("back + (1 << bit)")}, back + (1 << bit), back)
    ), 0)"""
    kmer_hash = f"xxhash64(key >> {POSITION_BITS}, {occurrence})"
    return f"transform({keys}, (key, i) -> {kmer_hash} & ~{_POSITION_MASK} | key & {_POSITION_MASK})"


def _assign_to_slots(keys: str, scheme: OrderMinHash) -> str:
    """Assign each k-mer to a slot in every round, then sort by slot, round and rank."""
    slot_and_rank_mask = -(2**scheme.slot_shift) | (
        2**scheme.deal_shift - 2**POSITION_BITS
    )
    key = f"""xxhash64(key >> {POSITION_BITS}, deal) & {slot_and_rank_mask}L
        | (deal << {scheme.deal_shift}) | key & {_POSITION_MASK}"""
    rounds = f"sequence(0L, {scheme.dealt - 1} DIV size({keys}))"
    return f"sort_array(flatten(transform({rounds}, deal -> transform({keys}, key -> {key}))))"


def _hash_slot_tuples(keys: str, kmers: str, scheme: OrderMinHash) -> str:
    """Hash each slot's lowest-ranked k-mers in text order and combine with the slot index."""

    def extract_slot(key: str) -> str:
        return f"({key} >>> {scheme.slot_shift})"

    slot_starts = f"""filter(
        sequence(0, size({keys}) - 1), i -> i = 0 OR {extract_slot(f"({keys}[i] ^ {keys}[i - 1])")} > 0
    )"""
    current_slot = extract_slot(f"{keys}[first]")
    candidates = f"slice({keys}, first + 1, {scheme.tuple_size})"
    selected = f"filter({candidates}, key -> {extract_slot('key')} = {current_slot})"
    positions = f"sort_array(transform({selected}, key -> int(key & {_POSITION_MASK})))"
    tuple_hash = f"hash(transform({positions}, position -> {kmers}[position]))"
    return f"transform({slot_starts}, first -> {tuple_hash} & -{scheme.slots} | int({current_slot}))"
