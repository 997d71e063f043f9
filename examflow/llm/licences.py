"""Finds licence notices and licence texts by the Dice coefficient of word bigrams.

A text's words are taken across line ends. Where some of its bigrams are a
template's, the window of the template's length that begins where these
bigrams place it is compared with the template. All of it is Spark SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices by which works state their licence, and short licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
}
#: The folder with the full texts of longer licences, one file each.
TEXTS = "licence_texts"
#: What separates words, in Java's and in Python's regular expressions.
GAPS, PLAIN_GAPS = r"[^\p{L}\p{N}]+", r"[\W_]+"


def all_templates() -> list[tuple[str, str]]:
    """Licence names with a notice or a full text; a licence can have both.
    The texts are read from the package, which may be a zip file."""
    texts = {p.name.removesuffix(".txt"): p.read_text(encoding="utf-8")
             for p in files(__package__).joinpath(TEXTS).iterdir() if p.name.endswith(".txt")}
    if not texts:
        raise FileNotFoundError("the package was installed without its licence texts")
    return [*NOTICES.items(), *sorted(texts.items())]


def words_in(text: Column) -> Column:
    """The words of a text in lower case; only letters and digits make words."""
    return F.filter(F.split(F.lower(text), GAPS), lambda w: w != "")


def word_bigrams(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.concat(a, F.lit(" "), b))


def needed_bigrams(bigrams: list[str], percent: int) -> list[str]:
    """Distinct bigrams of a template of which every window that resembles it
    holds at least one: so many that it cannot lack them all, long ones first,
    since these are rare elsewhere."""
    found = sorted(set(bigrams), key=lambda x: (-len(x), x))
    return found[: len(found) + 1 + (-len(found) * percent) // (200 - percent)]


def template_struct(name: str, text: str, percent: int) -> tuple[Column, list[str]]:
    """A template as a constant: its name, distinct bigrams, needed bigrams
    with their places, and length in bigrams; and the needed ones as a list."""
    words = re.sub(PLAIN_GAPS, " ", text.lower()).split()
    bigrams = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    marks = needed_bigrams(bigrams, percent)

    def constant(values: list) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",")
    return F.struct(F.lit(name).alias("licence"), constant(list(dict.fromkeys(bigrams))).alias("bigrams"),
                    constant(marks).alias("marks"), constant([bigrams.index(x) for x in marks]).cast("array<int>").alias("places"),
                    F.lit(len(bigrams)).alias("length")), marks


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None, percent: int = 80) -> DataFrame:
    """``id, line, licence, dice``: the passages that resemble a template with
    a Dice coefficient of ``percent`` or more. Of passages that overlap, the
    one that shares most bigrams with its template counts, then the more
    similar, then the first by name. ``line`` is where it begins, from 1.

    Null and empty texts hold nothing. Repeated rows report their passages again."""
    known = [template_struct(name, text, percent) for name, text in templates or all_templates()]
    table, needed = F.array(*[t for t, _ in known]), sorted({x for _, marks in known for x in marks})

    def once(df: DataFrame, name: str, value: Column) -> DataFrame:  # a generator's output is not computed again
        return df.select("*", F.explode(F.array(value)).alias(name))
    rows = once(docs.select(id_col, F.col(text_col).alias("__text")), "found", word_bigrams(words_in(F.col("__text"))))
    rows = once(rows, "hits", F.filter(F.transform("found", lambda g, i: F.when(
        g.isin(needed), F.struct(g.alias("bigram"), i.alias("at")))), lambda h: h.isNotNull())).where(F.size("hits") > 0)
    # a window that resembles a template holds this share of its bigrams, so the text does too
    possible = F.filter(table, lambda t: F.arrays_overlap("hits.bigram", t["marks"]) & (
        F.size(F.array_intersect("found", t["bigrams"])) * (200 - percent) >= F.size(t["bigrams"]) * percent))

    def passages(t: Column) -> Column:
        def start(h: Column) -> Column:
            return F.greatest(h["at"] - F.get(t["places"], F.array_position(t["marks"], h["bigram"]).cast("int") - 1), F.lit(0))
        starts = F.filter(F.array_distinct(F.transform(F.filter("hits", lambda h: F.array_contains(t["marks"], h["bigram"])), start)),
                          lambda s: s < F.size("found"))

        def compared(s: Column) -> Column:
            window = F.slice("found", s + 1, t["length"])
            shared = F.size(F.array_intersect(window, t["bigrams"]))
            dice = 2 * shared / (F.size(F.array_distinct(window)) + F.size(t["bigrams"]))
            return F.struct((-shared).alias("missed"), (-dice).alias("below"), t["licence"].alias("licence"),
                            s.alias("start"), (s + t["length"]).alias("last"))
        return F.filter(F.transform(starts, compared), lambda x: -x["below"] * 100 >= percent)
    rows = once(rows, "passages", F.array_sort(F.flatten(F.transform(possible, passages)))).where(F.size("passages") > 0)
    best = F.aggregate("passages", F.slice("passages", 1, 0), lambda kept, x: F.when(
        F.exists(kept, lambda y: (x["start"] <= y["last"]) & (y["start"] <= x["last"])), kept).otherwise(F.concat(kept, F.array(x))))

    def line_of(start: Column) -> Column:
        first = F.struct(F.lit(0).alias("words"), F.lit(0).alias("line"))
        return F.aggregate(F.split("__text", "\n"), first, lambda a, x: F.when(a["words"] > start, a).otherwise(
            F.struct((a["words"] + F.size(words_in(x))).alias("words"), (a["line"] + 1).alias("line"))))["line"]
    return rows.select(id_col, "__text", F.explode(best).alias("best")).select(
        id_col, line_of(F.col("best.start")).alias("line"), F.col("best.licence").alias("licence"), (-F.col("best.below")).alias("dice"))
