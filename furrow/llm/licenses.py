"""Licence notices in texts: ordered rules of regular expressions behind a keyword test.

Texts are first brought to plain words (lower-case A-Z, digits and non-ASCII letters, single spaces), so a notice that
runs over lines or punctuation still matches. A rule's expression only runs if its keyword occurs. Where detections
overlap, one that lies within another of a higher priority is dropped, so "apache license version 2 0" does not also
count as an unversioned licence.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every rule's match holds one of these, so most texts are done after a few plain searches.
GATES = ("licen", "copyright", "rights reserved", "cc", "creative", "permission", "bsd", "public domain", "confidential", "unauthori", "redistribution")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Phrases that always count, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licences with versions: label, keyword, the words of the name, versions.
_VERSIONED = [
    ("gpl", "general public licen", "(?:gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("lgpl", "lesser general public", "(?:gnu )?lesser general public licen[cs]e", "2.1 3.0"),
    ("lgpl", "library general public", "(?:gnu )?library general public licen[cs]e", "2.0"),
    ("agpl", "affero general public", "(?:gnu )?affero general public licen[cs]e", "1.0 3.0"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("apache", "apache", "apache (?:software )?licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("eupl", "european union public", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("cddl", "common development", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    ("osl", "open software", "open software licen[cs]e", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("bsl", "boost", "boost software licen[cs]e", "1.0"),
    ("lppl", "latex project", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("ofl", "sil open font", "sil open font licen[cs]e", "1.0 1.1"),
    ("odbl", "open database", "open database licen[cs]e", "1.0"),
    ("psf", "python", "python (?:software foundation )?licen[cs]e", "2.0"),
]
# The parts of Creative Commons licences: code, wording.
_COMMONS = [
    ("by", "attribution"), ("by-sa", "attribution share ?alike"), ("by-nd", "attribution no ?deriv(?:ative)?s?"),
    ("by-nc", "attribution non ?commercial"), ("by-nc-sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
]
# Notices without a version: label, keyword, expression.
_PLAIN = [
    ("mit", "mit licen", "mit licen[cs]e"),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc licen", "isc licen[cs]e"),
    ("isc", "permission to use copy modify", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "bsd", "(?:simplified |modified |new )?bsd (?:style )?licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd)(?: licen[cs]e)?"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "zlib", "zlib (?:libpng )?licen[cs]e"),
    ("unlicense", "unencumbered software", "free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the", "do what the [a-z]+ you want to public licen[cs]e"),
    ("public-domain", "public domain", "(?:released|dedicated|placed|is) (?:in|in ?to|to) the public domain"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
    ("no-copying", "without permission", "(?:reproduced|copied|distributed|used) without (?:prior )?(?:written )?permission"),
    ("no-copying", "unauthori", "unauthori[sz]ed (?:copying|use|reproduction|distribution)"),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}"),
    ("reserved", "rights reserved", "(?:all|some) rights reserved"),
    ("licensed", "licensed under", "licen[cs]ed under the terms of"),
]


def rules() -> list[tuple[str, str, str, int]]:
    """(label, keyword, expression, priority) of every rule; the more a rule says, the higher its priority."""
    out = [(label, key, text, 1) for label, key, text in _PLAIN]
    for label, key, name, versions in _VERSIONED:
        out.append((label, key, name, 1))
        for v in versions.split():
            major, minor = v.split(".")
            number = f"(?:v|version )?{major}" + (f" {minor}" if minor != "0" else "(?: 0)?")
            out.append((f"{label}-{v}", key, f"{name} {number}(?! [0-9] )", 2))
            out.append((f"{label}-{v}", key, f"{number} of the {name}", 2))
            out.append((f"{label}-{v}-or-later", key, f"{name} (?:as published by the free software foundation )?(?:either )?{number} (?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?", 3))
            out.append((f"{label}-{v}-only", key, f"{name} {number} only", 3))
    for (code, wording), version in product(_COMMONS, ["", "1.0", "2.0", "2.5", "3.0", "4.0"]):
        number, label = version.replace(".", " "), f"cc-{code}" + f"-{version}" * bool(version)
        priority = 1 + code.count("-") + 3 * bool(version)
        out.append((label, "cc by", f"cc {code.replace('-', ' ')} {number}".strip(), priority))
        out.append((label, "creative commons", f"creative commons {wording}" + (f" (?:international |unported |generic )?{number}" if version else ""), priority))
        out.append((label, "licenses " + code.split("-")[0], f"creativecommons org licenses {code.replace('-', ' ')} {number}".strip(), priority))
    return out


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = BASE_PHRASES) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, detections, score), one row per document.

    ``n_base`` counts the places where a phrase's words stand in a row; ``first_word`` and ``last_word`` are the
    smallest and largest word (from 0) at which one starts, or null. ``base_labels`` and ``labels`` (with the rules')
    are sorted, distinct and joined by commas. ``detections`` holds what the rules found and kept: label, and start and
    stop as characters of the plain words. ``score`` grows with the priorities of what was found, from 0 to 1. A null
    text counts as empty.
    """
    text = F.col("words")
    held = {p: F.contains(text, F.lit(f" {p} ")) for p in phrases}
    places = lambda p: F.when(held[p], F.regexp_count(text, F.lit(f" {p}(?= )"))).otherwise(0)
    first = lambda p: F.when(held[p], _spaces(F.substring_index(text, f" {p} ", 1)))
    last = lambda p: F.when(held[p], F.col("n_words") - _spaces(F.substring_index(text, f" {p} ", -1)) - len(p.split()))
    least = lambda f, how, empty: how(*[F.coalesce(f(p), F.lit(empty).cast("long")) for p in phrases], F.lit(empty).cast("long"))
    base = F.array_compact(F.array(*[F.when(held[p], F.lit(label)) for p, label in phrases.items()]))

    table = rules()
    keywords = sorted({k for _, k, _, _ in table})
    by_keyword = F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*[F.struct(F.lit(f" (?:{e})(?= )").alias("regex"), F.lit(label).alias("label"), F.lit(p).alias("priority")) for label, key, e, p in table if key == k]).alias("rules")) for k in keywords])
    rule = "struct<regex: string, label: string, priority: int>"
    found = F.filter(F.flatten(F.transform(F.filter(by_keyword, lambda k: F.contains(text, k["keyword"])), lambda k: k["rules"])), lambda r: F.regexp_like(text, r["regex"]))

    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++", " "))
    out = documents.select(F.col("doc_id").cast("long").alias("doc_id"), plain.alias("plain"))
    out = out.withColumn("n_words", F.when(F.col("plain") == "", F.lit(0).cast("long")).otherwise(_spaces(F.col("plain")) + 1))
    out = out.withColumn("lower", F.lower("plain"))  # also changes letters beyond A-Z, which can only open the gate wider
    gate = F.lit(False)
    for k in (*GATES, *phrases):
        gate = gate | F.contains(F.col("lower"), F.lit(k))
    words = F.concat(F.lit(" "), F.translate("plain", _UPPER, _UPPER.lower()), F.lit(" "))
    out = out.withColumn("gate", gate).select("doc_id", "n_words", "gate", F.when(F.col("gate"), words).otherwise(" ").alias("words"))
    out = out.withColumn("found", F.when(F.col("gate"), found).otherwise(F.array().cast(f"array<{rule}>")))

    # Marks around each match cut the text into pieces; every second piece is a match, and lengths add up to places.
    spans = F.expr(
        r"""flatten(transform(found, r -> aggregate(
              split(regexp_replace(words, r.regex, '\u0001$0\u0001'), '\u0001'),
              struct(0 as at, false as inside, cast(array() as array<struct<start: int, stop: int, priority: int, label: string>>) as spans),
              (s, piece) -> struct(s.at + length(piece) as at, not s.inside as inside,
                if(s.inside, concat(s.spans, array(struct(s.at + 1 as start, s.at + length(piece) as stop, r.priority as priority, r.label as label))), s.spans) as spans),
              s -> s.spans)))"""
    )
    # Sorted by start, longest first, whatever holds a span comes before it; one fold remembers how far each priority reaches.
    top = max(p for _, _, _, p in table)
    kept = F.expr(
        f"""aggregate(array_sort(spans, (a, b) -> case when a.start <> b.start then a.start - b.start when a.stop <> b.stop then b.stop - a.stop else b.priority - a.priority end),
              struct(array_repeat(-1, {top + 1}) as reach, slice(spans, 1, 0) as kept),
              (s, x) -> struct(transform(s.reach, (r, p) -> if(p < x.priority, greatest(r, x.stop), r)) as reach,
                if(element_at(s.reach, x.priority + 1) >= x.stop, s.kept, concat(s.kept, array(x))) as kept),
              s -> s.kept)"""
    )
    out = out.withColumn("spans", spans).withColumn("kept", F.when(F.size("spans") > 0, kept).otherwise(F.col("spans")))
    detections = F.transform("kept", lambda x: F.struct(x["label"].alias("label"), x["start"].alias("start"), x["stop"].alias("stop")))
    labels = F.array_sort(F.array_distinct(F.concat(base, F.transform("kept", lambda x: x["label"]))))
    weight = F.aggregate(F.array_distinct(F.transform("kept", lambda x: F.struct(x["label"], x["priority"].alias("p")))), F.size(F.array_distinct(base)).cast("double"), lambda s, x: s + x["p"])
    return out.select(
        "doc_id", "n_words", sum((places(p) for p in phrases), F.lit(0)).cast("long").alias("n_base"),
        F.nullif(least(first, F.least, 1 << 62), F.lit(1 << 62)).alias("first_word"), F.nullif(least(last, F.greatest, -1), F.lit(-1).cast("long")).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(base))).alias("base_labels"), F.concat_ws(",", labels).alias("labels"),
        detections.alias("detections"), (1 - F.exp(-weight)).alias("score"),
    )
