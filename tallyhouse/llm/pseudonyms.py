"""Format-preserving PII pseudonymisation using only native DataFrame operations.

Each validated value is permuted within its format by a keyed Feistel network. Equal values map to
the same pseudonym in every document, regardless of punctuation, and distinct values of a format
never collide. No lookup table or shuffle is needed.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import let, with_fields
from tallyhouse.llm.personal_data import FORMATS, PiiFormat, interleave

FEISTEL_ROUNDS = 10


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymise PII in ``text``, adding ``n_pseudonyms`` and a sorted ``pseudonym_kinds`` array.

    Existing columns with those names are overwritten. Matches that fail validation are left
    unchanged, as is all other text. A null text stays null, with no pseudonyms. Rows are processed
    independently, so null ids, duplicate rows and empty input pass through.

    Anyone with the key can reverse the pseudonyms. A digest of the key, which is enough to do the
    same, appears in the query plan, so treat the job's plans and event logs as secrets too.
    """
    result = let(
        pseudonymise_text(col("text"), key, formats),
        lambda rewritten: struct(
            rewritten.text.alias("text"),
            size(rewritten.kinds).cast("long").alias("n_pseudonyms"),
            sort_array(array_distinct(rewritten.kinds)).alias("pseudonym_kinds"),
        ),
    )
    return with_fields(docs, result, ["text", "n_pseudonyms", "pseudonym_kinds"])


def pseudonymise_text(
    text: Column, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """Return a struct of the rewritten ``text`` and the PII ``kinds`` replaced, in match order."""
    secret = hashlib.sha256(key.encode()).hexdigest()[:32]
    candidate_pattern = "|".join(
        dict.fromkeys(f"(?:{pii_format.pattern})" for pii_format in formats)
    )

    def replace_match(value: Column) -> Column:
        cases = [
            when(
                value.rlike(f"^(?:{pii_format.pattern})$") & pii_format.is_valid(value),
                _result_struct(
                    _pseudonymise_value(value, pii_format, secret),
                    lit([pii_format.name]),
                ),
            )
            for pii_format in formats
        ]
        return coalesce(*cases, _result_struct(value, array()))

    def rewrite_line(line: Column) -> Column:
        segments = split(line, candidate_pattern)
        rewritten = let(
            transform(
                regexp_extract_all(line, lit(candidate_pattern), 0), replace_match
            ),
            lambda replacements: _result_struct(
                interleave(segments, replacements.text), flatten(replacements.kinds)
            ),
        )
        return when(line.rlike("[0-9@]"), rewritten).otherwise(
            _result_struct(line, array())
        )

    return let(
        transform(split(text, "\n"), rewrite_line),
        lambda lines: _result_struct(
            array_join(lines.text, "\n"), coalesce(flatten(lines.kinds), array())
        ),
    )


def permute(symbols: Column, radices: Column, key: str) -> Column:
    """Apply a keyed permutation over the space of symbol arrays with the given radices.

    The halves of the Feistel network are the even and odd positions. Each round adds a keyed hash
    of one half to the other, element-wise and modulo each radix, so the format is preserved.
    """

    def apply_round(state: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_idx % 2).cast(
            "array<string>"
        )
        message = concat_ws(",", lit(key), round_idx, size(state), fixed_half)

        def shift_symbol(symbol: Column, i: Column, digest: Column) -> Column:
            shift = pmod(xxhash64(digest, i), radices[i]).cast("int")
            in_active_half = i % 2 == round_idx % 2
            return when(in_active_half, (symbol + shift) % radices[i]).otherwise(symbol)

        return let(
            sha2(message, 256),
            lambda digest: transform(
                state, lambda symbol, i: shift_symbol(symbol, i, digest)
            ),
        )

    return aggregate(
        lit(list(range(FEISTEL_ROUNDS))), symbols.cast("array<int>"), apply_round
    )


def _pseudonymise_value(value: Column, pii_format: PiiFormat, secret: str) -> Column:
    permuted = let(
        pii_format.radices(value),
        lambda radices: permute(
            pii_format.symbols(value), radices, f"{secret},{pii_format.name}"
        ),
    )
    return let(permuted, lambda symbols: pii_format.write(value, symbols))


def _result_struct(text: Column, kinds: Column) -> Column:
    return struct(text.alias("text"), kinds.cast("array<string>").alias("kinds"))
