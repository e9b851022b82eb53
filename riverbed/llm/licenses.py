"""Licence notices in texts, by ordered signature rules.

A text is first reduced to its words, so that line breaks, comment signs and punctuation
do not hide a phrase. Texts that mention licensing at all are then searched with every
rule whose keyword they contain. Of overlapping detections the outermost wins, and of
equal ones the rule of higher priority.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.corpus import match_spans, read_corpus, running

# Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# (label, keyword that must occur, the licence's name as a pattern over lower-case words, versions)
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
FAMILIES = (
    ("mit", "mit", "mit", ()),
    ("mit", "x11", "x11", ()),
    ("mit", "expat", "expat", ()),
    ("apache", "apache", "apache(?: software)?", ("1 0", "1 1", "2 0")),
    ("gpl", "general public", "(?:gnu )?general public", ("1", "2", "3")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1", "2", "3")),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public", ("2", "2 1", "3")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2", "2 1", "3")),
    ("agpl", "affero", "(?:gnu )?affero general public", ("1", "3")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1", "3")),
    ("bsd", "bsd", "(?:(?:new|simplified|modified|revised|[0234] clause) )?bsd", ()),
    ("mpl", "mozilla", "mozilla public", ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", "mpl", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", "eclipse public", ("1 0", "2 0")),
    ("eupl", "european union", "european union public", ("1 1", "1 2")),
    ("cddl", "common development", "common development and distribution", ("1 0", "1 1")),
    ("cpl", "common public", "common public", ("1 0",)),
    ("artistic", "artistic", "artistic", ("1 0", "2 0")),
    ("isc", "isc", "isc", ()),
    ("zlib", "zlib", "zlib", ()),
    ("boost", "boost", "boost(?: software)?", ("1 0",)),
    ("wtfpl", "wtfpl", "wtfpl", ("1", "2")),
    ("python", "python", "python(?: software foundation)?", ("2",)),
    ("php", "php", "php", ("3 0", "3 01")),
    ("ofl", "open font", "(?:sil )?open font", ("1 0", "1 1")),
    ("odbl", "database", "open (?:data commons )?(?:open )?database", ("1 0",)),
    ("postgresql", "postgresql", "postgresql", ()),
    ("cc0", "cc0", "(?:creative commons )?cc0", ("1 0",)),
    ("cc-by", "attribution", "(?:creative commons|cc) attribution", CC_VERSIONS),
    ("cc-by-sa", "attribution", "(?:creative commons|cc) attribution share ?alike", CC_VERSIONS),
    ("cc-by-nd", "attribution", "(?:creative commons|cc) attribution no ?deriv(?:ative)?s", CC_VERSIONS),
    ("cc-by-nc", "attribution", "(?:creative commons|cc) attribution non ?commercial", CC_VERSIONS),
    ("cc-by-nc-sa", "attribution", "(?:creative commons|cc) attribution non ?commercial share ?alike", CC_VERSIONS),
)

# Wordings that carry a licence without naming it.
WORDINGS = (
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice", 0.95),
    ("isc", "without fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee", 0.95),
    ("zlib", "authors be held", "in no event will the authors be held liable for any damages arising from the use of this software", 0.9),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain", 0.95),
    ("proprietary", "all rights", "all rights reserved", 0.5),
)

LICENCE = "licen[sc]ed?"
OR_LATER = "(?: (?:only|or (?:any )?(?:later|newer)(?: version)?))?"
# Every text that a rule or phrase matches has one of these.
MENTIONS = ("licen|spdx|copyright|permission|redistribution|public domain|all rights|gpl|cc0|"
            "(?:released|distributed|available) under|authors be held")
RULES = "array<struct<priority:int,label:string,keyword:string,pattern:string,weight:double>>"


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """All rules as (priority, label, keyword, pattern, weight), the most specific first.

    Each family yields one rule per version and form (a grant "under" the licence, an SPDX
    tag, the title with its version), and forms without a version.
    """
    rules = [(label, keyword, wording, weight) for label, keyword, wording, weight in WORDINGS]
    for label, keyword, name, versions in FAMILIES:
        grant = f"(?:licensed|released|distributed|available) under (?:the terms of )?(?:the )?{name}(?: {LICENCE})?"
        tag = f"spdx license identifier {label.replace('-', ' ')}"
        title = f"(?:the )?{name} {LICENCE}"
        for version in versions:
            number = f"(?:version |v ?)?{version}{OR_LATER}"
            versioned = f"{label}-{version.replace(' ', '.')}"
            rules += [(versioned, keyword, f"{grant} {number}", 1.0), (versioned, "spdx", f"{tag} {number}", 1.0),
                      (versioned, keyword, f"{title} {number}", 0.9)]
        rules += [(label, keyword, grant, 0.9), (label, "spdx", tag, 1.0), (label, keyword, title, 0.7)]
    return [(priority, label, keyword, f"(?<= ){pattern}(?= )", weight)
            for priority, (label, keyword, pattern, weight) in enumerate(rules)]


def words_only(text: Column) -> Column:
    """The words of ``text`` in lower case, one space before, between and after them."""
    words = F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")),
                             r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    return F.lower(words)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    # One space stands before the first word, and one before each further word.
    return F.transform(match_spans(words, f"(?<= ){phrase}(?= )", _spaces), lambda span: F.struct(
        (span["start"] - 1).cast("long").alias("word"), F.lit(label).alias("label")))


def _outermost(found: Column) -> Column:
    """Detections that no other one contains; the higher priority wins between equal ones."""
    fields = ("start", "last", "priority", "label", "weight", "end")

    def reaching(one: Column, reach: Column) -> Column:
        return F.struct(*[one[name].alias(name) for name in fields], reach.alias("reach"))

    def kept(items: Column) -> Column:
        outside = F.filter(items, lambda one, at: (at == 0) | (one["end"] > F.get(items, at - 1)["reach"]))
        return F.transform(outside, lambda one: F.struct(*[one[name].alias(name) for name in fields]))

    ordered = F.array_sort(found)  # by start, then longest first, then priority
    return running(F.transform(ordered, lambda one: reaching(one, one["end"])),
                   lambda earlier, later: reaching(later, F.greatest(earlier["reach"], later["reach"])), kept)


def detections(words: Column) -> Column:
    """Licence detections in a ``words_only`` text, as (start, ..., label, weight, end)."""
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in signature_rules()]).cast(RULES)

    def apply(rule: Column) -> Column:
        return F.transform(match_spans(words, rule["pattern"]), lambda span: F.struct(
            span["start"].alias("start"), (-span["end"]).alias("last"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["weight"].alias("weight"), span["end"].alias("end")))

    return _outermost(F.flatten(F.transform(F.filter(rules, lambda rule: F.contains(words, rule["keyword"])), apply)))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence phrases and detections of every document.

    Returns (doc_id, n_words, phrases, found): ``phrases`` are the places of the fixed phrases
    as (word, label), ``found`` the detections of the signature rules. Both are empty for
    texts that mention no licence, also for null and empty ones.
    """
    words = documents.select("doc_id", words_only(F.col("text")).alias("words"))
    mentions = F.col("words").rlike(MENTIONS)
    places = F.concat(*[_phrase_places(F.col("words"), phrase, label) for phrase, label in PHRASES.items()])
    return words.select(
        "doc_id", (_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        F.when(mentions, places).otherwise(F.array().cast("array<struct<word:bigint,label:string>>")).alias("phrases"),
        F.when(mentions, detections(F.col("words"))).otherwise(F.array().cast(
            "array<struct<start:int,last:int,priority:int,label:string,weight:double,end:int>>")).alias("found"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of every text of ``documents``, with the places of the fixed phrases."""
    scanned = scan_licenses(read_corpus(spark, base_dir, "documents"))
    base = F.array_sort(F.array_distinct(F.col("phrases.label")))
    weights = F.concat(F.col("found.weight"), F.transform("phrases", lambda place: F.lit(0.7).cast("double")))
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("found.label"))), ",").alias("labels"),
        F.coalesce(F.array_max(weights), F.lit(0.0)).alias("score"))
