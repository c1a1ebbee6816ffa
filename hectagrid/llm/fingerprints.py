"""Homomorphic fingerprints of the multiset of a text's paragraphs, in SQL functions alone.

Each paragraph, meaning each line that is not empty, is hashed to a vector of 64 lanes. A
fingerprint is the sum of these vectors modulo 2**32, written in hex. So the order of paragraphs
does not matter but their number does, and paragraphs can be added to or taken from a fingerprint
without reading the rest of the text.

A paragraph's lanes are odd numbers of 16 bits around 0. Their sums seldom wrap, which makes a
fingerprint also a random projection from which :func:`likeness` can be read. It is no defence
against collisions that are made on purpose.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from hectagrid.llm.frames import let

LANES = 64
LANE_DIGITS = 8
MODULUS = 16**LANE_DIGITS
PARAGRAPH_BITS = 16


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text; all zeros for a null text or one without paragraphs."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def lane_sum(digests: Column, lane: Column) -> Column:
        def add(total: Column, digest: Column) -> Column:
            return total + shiftright(
                xxhash64(lane, digest), 64 - PARAGRAPH_BITS
            ).bitwiseOR(1)

        return aggregate(digests, lit(0).cast("long"), add)

    lanes = sequence(lit(1), lit(LANES))
    return _encode_lanes(
        let(digests, lambda known: transform(lanes, lambda lane: lane_sum(known, lane)))
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each text."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def insert(whole: Column, paragraphs: Column) -> Column:
    """A fingerprint after the paragraphs of a text were added; null if ``whole`` is."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(whole),
            _decode_lanes(fingerprint(paragraphs)),
            lambda a, b: a + b,
        )
    )


def subtract_paragraphs(whole: Column, paragraphs: Column) -> Column:
    """A fingerprint after the paragraphs of a text were removed; null if ``whole`` is."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(whole),
            _decode_lanes(fingerprint(paragraphs)),
            lambda a, b: a - b,
        )
    )


def tanimoto_similarity(left: Column | str, right: Column | str) -> Column:
    """An estimate, from 0 to 1, of the share of their paragraphs that two texts have in common.

    This is the Tanimoto coefficient of the vectors. It is 1 only for equal fingerprints, scatters
    by about 0.06 for unrelated texts, and is null if either fingerprint is.
    """

    def total(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda so_far, term: so_far + term)

    def products(a: Column, b: Column) -> Column:
        return struct((a * b).alias("common"), F.pow(a - b, 2).alias("apart"))

    def coefficient(terms: Column) -> Column:
        common = greatest(total(terms["common"]), lit(0.0))
        apart = total(terms["apart"])
        return when(apart == 0, 1.0).otherwise(common / (common + apart))

    return let(
        zip_with(_decode_lanes(left), _decode_lanes(right), products), coefficient
    )


def combine_fingerprints(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, fingerprint)``: the sum of each group's fingerprints, skipping null ones.

    Two copies of a corpus agree in it however their paragraphs are ordered or dealt to documents.
    """
    parsed = rows.select(*by, _decode_lanes("fingerprint").alias("fingerprint"))
    # Decimals, because the sum over a large corpus can overflow a long before it is reduced.
    sums = [
        F.sum(col("fingerprint")[lane].cast("decimal(20)")) for lane in range(LANES)
    ]
    reduced = [coalesce((total % MODULUS).cast("long"), lit(0)) for total in sums]
    return parsed.groupBy(*by).agg(_encode_lanes(array(*reduced)).alias("fingerprint"))


def _encode_lanes(lanes: Column) -> Column:
    digits = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, MODULUS)), LANE_DIGITS, "0")
    )
    return lower(array_join(digits, ""))


def _decode_lanes(written: Column | str) -> Column:
    """The lanes of a fingerprint as the residues nearest to 0."""
    half = MODULUS // 2
    digits = regexp_extract_all(written, lit(f".{{{LANE_DIGITS}}}"), 0)
    return transform(
        digits, lambda x: (conv(x, 16, 10).cast("long") + half) % MODULUS - half
    )
