"""Sentence-based licence detection using only native Spark expressions, with no shuffle.

Each text is normalised and split into fragments at line and sentence boundaries. Consecutive
fragments that form a known sentence are mapped to its ID, so line wrapping and comment markers
do not affect matching. The sequence of IDs is then matched against each rule in order.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    exists,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from clicktide.llm.license_rules import CUES, LICENSES, RULES, SENTENCES, TERMS, Rule

# Maximum number of fragments (e.g. wrapped lines) that a known sentence can span.
_MAX_SENTENCE_FRAGMENTS = 16
# Maximum number of fragments between the starts of consecutive sentences in a rule.
_MAX_SENTENCE_GAP = _MAX_SENTENCE_FRAGMENTS + 4
_UNKNOWN = "_"

# Applied in order to lower-case text. These patterns behave the same in Java and Python.
_NORMALISATION_RULES = [
    (r"licence", "license"),
    (r"(?m)^[ \t*#/]*\(?[0-9a-z]\)(?=\s)", ""),
    (r"(?:spdx-license-identifier|license) *:", "licensed under "),
    (r"(?<=\d)\.0\b", ""),
    (r"(?:\b|(?<=gpl))v(?=\d)", " "),
    (r"[.!?;:](?=\s)", "\n"),
    (r"[\t\r -/:-@\[-`{-~\u00a0\u2018-\u201d]+", " "),
    (
        r"\b(?:(?:(?:this|the)\s+\w+|text|content)\s+is\s+)?(?:(?:dual|made)\s+)?"
        r"(?:licensed|released|distributed|published|provided|available)\s+under\s+"
        r"(?:the\s+terms\s+of\s+)?",
        "licensed_under ",
    ),
    (r"(?<=\d)\s+(?:only|or\s+later|international|unported)\b", ""),
    (r"\b(?:the|a|license|version|v)\b", ""),
    (r"neither\s+name\s+of\s[\s\S]{1,80}?\snor\s", "neither name nor "),
    (r" {2,}", " "),
]
# Splits a multi-licence notice, such as an SPDX expression, into one notice per licence.
_LICENSE_SEPARATOR_PATTERN = r"(?m) (?:or|and|with) (?<=^ ?licensed_under [^\n]{1,120})"
_FRAGMENT_PATTERN = r"[^ \n](?:[^\n]*[^ \n])?"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``licenses`` (sorted SPDX identifiers) and ``terms`` (their most restrictive terms).

    Texts with no licence, including null or empty texts, get an empty array and null terms. Rows
    are scanned independently. Existing columns are preserved unless they have one of these names.
    """
    with_licenses = docs.withColumn("licenses", detect_licenses(col("text")))
    return with_licenses.withColumn("terms", strictest_terms(col("licenses")))


def detect_licenses(text: Column) -> Column:
    def match_licenses(lower_text: Column) -> Column:
        has_cue = exists(lit(list(CUES)), lambda cue: lower_text.contains(cue))
        licenses = _apply_rules(
            _evaluate_once(_extract_fragments(lower_text), _sentence_ids)
        )
        return when(has_cue, licenses).otherwise(array())

    return _evaluate_once(lower(text), match_licenses)


def strictest_terms(licenses: Column) -> Column:
    ranks = _literal_map(
        {name: TERMS.index(info.terms) for name, info in LICENSES.items()}
    )
    return get(
        lit(list(TERMS)), array_max(transform(licenses, lambda name: ranks[name]))
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _literal_map(entries: dict) -> Column:
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))


def _extract_fragments(lower_text: Column) -> Column:
    text = reduce(
        lambda acc, rule: regexp_replace(acc, *rule), _NORMALISATION_RULES, lower_text
    )
    text = regexp_replace(text, _LICENSE_SEPARATOR_PATTERN, "\nlicensed_under ")
    return regexp_extract_all(text, lit(_FRAGMENT_PATTERN), 0)


def normalise_sentence(sentence: str) -> str:
    """Normalise a known sentence so that it can be compared with space-joined fragments."""
    text = reduce(
        lambda acc, rule: re.sub(*rule, acc), _NORMALISATION_RULES, sentence.lower()
    )
    return " ".join(text.split())


def _sentence_ids(fragments: Column) -> Column:
    """Map each fragment to the ID of the longest known sentence starting there, or ``_UNKNOWN``."""
    ids = {
        normalise_sentence(text): name
        for name, texts in SENTENCES.items()
        for text in texts
    }
    prefixes = sorted(
        {" ".join(text.split()[:n_words]) for text in ids for n_words in (1, 2)}
    )
    id_lookup = _literal_map(ids)

    def match_sentence(fragment: Column, index: Column) -> Column:
        candidate_ids = transform(
            sequence(lit(_MAX_SENTENCE_FRAGMENTS), lit(1)),
            lambda length: id_lookup[
                array_join(F.slice(fragments, index + 1, length), " ")
            ],
        )
        has_known_prefix = substring_index(fragment, " ", 2).isin(prefixes)
        longest_match = get(array_compact(candidate_ids), 0)
        return coalesce(when(has_known_prefix, longest_match), lit(_UNKNOWN))

    return transform(fragments, match_sentence)


def _build_rule_pattern(rule: Rule) -> str:
    gap = f"(?: {_UNKNOWN}){{0,{_MAX_SENTENCE_GAP}}} "
    return rf"(?<!\S){gap.join(map(re.escape, rule.sentences))}(?!\S)"


def _apply_rules(sentence_ids: Column) -> Column:
    """Return the licences of all matching rules. Rules run in order and consume their matches."""
    rules = arrays_zip(
        lit([rule.license for rule in RULES]).alias("license"),
        lit([rule.sentences[-1] for rule in RULES]).alias("last"),
        lit([_build_rule_pattern(rule) for rule in RULES]).alias("pattern"),
    )

    def build_state(unmatched_ids: Column, licenses: Column) -> Column:
        return struct(unmatched_ids.alias("unused"), licenses.alias("found"))

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = build_state(
            regexp_replace(state["unused"], rule["pattern"], lit("used")),
            array_append(state["found"], rule["license"]),
        )
        # Check for a substring first to avoid compiling the regex for every row.
        may_match = state["unused"].contains(rule["last"])
        is_match = may_match & regexp_like(state["unused"], rule["pattern"])
        return when(is_match, next_state).otherwise(state)

    initial_state = build_state(
        array_join(sentence_ids, " "), array().cast("array<string>")
    )
    return sort_array(
        array_distinct(aggregate(rules, initial_state, apply_rule)["found"])
    )
