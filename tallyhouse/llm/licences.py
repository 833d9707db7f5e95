"""Licence detection by sentence matching, using only DataFrame operations.

Texts are split into sentences, which are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then match the sequence of identifiers. Based on German, Manabe and Inoue,
"A Sentence-Matching Method for Automatic License Identification" (2010).
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_overlap,
    coalesce,
    flatten,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.columns import let, with_fields
from tallyhouse.llm.licence_rules import (
    FALLBACK_RULE,
    FAMILIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN_SENTENCE = "Unknown"
RESULT_COLUMNS = ("licences", "licence_family", "licence_sentences")

_SENTENCE_END = r"[.!?](?<!\bv\.)\s+|\n[ \t\r]*\n"
_NORMALISATIONS = (
    ("licenc", "licens"),
    (r"[^a-z0-9.]+|(?<![0-9])\.|\.(?![0-9])", " "),
    (r"(?:\b|(?<=gpl))v(?:ersion)? *+(?=[0-9])|\.0\b", " "),
    (" +", " "),
)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Detect licences in each full text, adding or replacing the ``RESULT_COLUMNS``.

    ``licences`` lists all detected licences in rule order, and ``licence_family`` is the most
    restrictive of their families. If no licence matches, the family is "unknown" when the text has
    licence sentences and "none" otherwise, including for null or empty text.
    ``licence_sentences`` lists the matched identifiers, with "Unknown" for unrecognised sentences
    about licensing. Rows are scanned independently, so null ids, duplicate rows and empty input
    pass through.
    """
    identifiers = let(lower("text"), _extract_identifiers)
    return with_fields(docs, let(identifiers, _build_scan_result), RESULT_COLUMNS)


def _has_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, KEYWORDS))


def _extract_identifiers(text: Column) -> Column:
    sentences = F.filter(split(text, _SENTENCE_END), _has_keyword)
    matches = transform(
        sentences, lambda sentence: let(_normalise_sentence(sentence), _match_sentence)
    )
    return when(_has_keyword(text), flatten(matches)).otherwise(array())


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATIONS:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence(sentence: Column) -> Column:
    """Return the identifiers matched in a sentence, ordered by position.

    A sentence can have several matches if it spans multiple clauses or unpunctuated lines.
    """
    positions = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})(?![^ ])")).alias("place"),
            lit(identifier).alias("identifier"),
        )
        for identifier, pattern in SENTENCE_PATTERNS.items()
    ]
    return let(
        sort_array(
            F.filter(array(*positions), lambda match: match.place > 0)
        ).identifier,
        lambda matched_ids: when(
            (size(matched_ids) == 0) & sentence.contains("licens"),
            lit([UNKNOWN_SENTENCE]),
        ).otherwise(matched_ids),
    )


def _apply_licence_rules(identifiers: Column) -> Column:
    """Apply each rule in order to the identifiers not consumed by earlier rules."""

    def make_state(remaining: Column, licences: Column) -> Column:
        return struct(
            remaining.alias("rest"), licences.cast("array<string>").alias("licences")
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = make_state(
            regexp_replace(state.rest, rule[1], lit("-")),
            array_append(state.licences, rule[0]),
        )
        is_eligible = (rule[0] != FALLBACK_RULE[0]) | (size(state.licences) == 0)
        return when(
            is_eligible & regexp_like(state.rest, rule[1]), next_state
        ).otherwise(state)

    rules = [
        [licence, rf"\b(?:{sequence})\b"]
        for licence, _, sequence in (*RULES, FALLBACK_RULE)
    ]
    initial_state = make_state(array_join(identifiers, " "), array())
    matched_licences = aggregate(lit(rules), initial_state, apply_rule).licences
    return when(size(identifiers) > 0, matched_licences).otherwise(array())


def _build_scan_result(identifiers: Column) -> Column:
    def build_struct(licences: Column) -> Column:
        families = [
            when(arrays_overlap(licences, lit(_licences_in_family(family))), family)
            for family in FAMILIES
        ]
        default_family = when(size(identifiers) > 0, "unknown").otherwise("none")
        fields = (licences, coalesce(*families, default_family), identifiers)
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, RESULT_COLUMNS, strict=True)
            )
        )

    return let(_apply_licence_rules(identifiers), build_struct)


def _licences_in_family(family: str) -> list[str]:
    return [
        licence
        for licence, rule_family, _ in (*RULES, FALLBACK_RULE)
        if rule_family == family
    ]
