"""Licence notices in documents: fixed phrases, and an exact set-similarity join with templates.

A text block matches a template if it holds at least ``MIN_CONTAINMENT`` of the
template's distinct words. Blocks are all runs of words that are a little longer than the
template, also across line breaks, so a long line that holds the words far apart is no
match. Instead of comparing every block with every template, words are put in order of
their frequency in the whole corpus, rarest first. To reach the threshold, a block must
hold one of a template's first words (prefix filter), and the text around that word must
hold enough words of the template (length filter) that come no earlier in its order
(positional filter). No match is missed.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.hashing import text_bytes

MIN_CONTAINMENT = 0.9
# Words in a block, as a multiple of the template's length.
RUN_LENGTH = 1.25

# Phrases that name a licence beyond doubt, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Customary notices of common licences. Up to ten distinct words must all be there.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("all-rights-reserved", "All rights reserved"),
)

# Everything but letters, digits and bytes beyond ASCII separates words.
_TO_BLANK = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text in lower case."""
    return text_bytes(text).translate(_TO_BLANK).split()


@dataclass(frozen=True)
class Template:
    label: str
    order: tuple[bytes, ...]  # distinct words, rarest in the corpus first
    needed: int
    run: int  # words in a block


class TemplateIndex:
    """Templates by the words of which a matching block must hold one."""

    def __init__(self, templates: Sequence[tuple[str, str]], frequency: Mapping[bytes, int], share: float):
        vocabulary = {w for _, text in templates for w in words(text)}
        self.rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
        self.by_word: dict[bytes, list[tuple[int, Template]]] = {}
        found = []
        for label, text in templates:
            order = tuple(sorted(set(words(text)), key=self.rank.__getitem__))
            if order:
                needed, run = math.ceil(share * len(order) - 1e-9), math.ceil(RUN_LENGTH * len(words(text)))
                found.append(Template(label, order, needed, run))
                for i, word in enumerate(order[: len(order) - found[-1].needed + 1]):
                    self.by_word.setdefault(word, []).append((i, found[-1]))
        self.fewest = min((t.needed for t in found), default=0)

    def blocks(self, text: Sequence[bytes]) -> Iterator[tuple[str, int, int, float]]:
        """Label, first and last word, and share held, of blocks that match.

        Every block that matches is found by its rarest word. The same notice may appear
        more than once, each time with a little more or less of the text around it.
        """
        for at, word in enumerate(text):
            for i, template in self.by_word.get(word, ()):
                later = template.order[i:]
                near = [n for n in range(max(0, at - template.run + 1), min(len(text), at + template.run)) if text[n] in later]
                if len({text[n] for n in near}) < template.needed:
                    continue
                for first in near[: near.index(at) + 1]:
                    held = [n for n in near if first <= n < first + template.run]
                    overlap = len({text[n] for n in held})
                    if overlap >= template.needed:
                        yield template.label, first, held[-1], overlap / len(template.order)

    def notices(self, text: Sequence[bytes]) -> list[tuple[int, str, float]]:
        """First word, label and share of every notice; of blocks that overlap, the one that holds most."""
        if len(self.rank.keys() & text) < max(1, self.fewest):
            return []
        kept: list[tuple[str, int, int, float]] = []
        for block in sorted(set(self.blocks(text))):
            label, first, _, share = block
            if not kept or kept[-1][0] != label or kept[-1][2] < first:
                kept.append(block)
            elif share > kept[-1][3]:
                kept[-1] = block
        return sorted((first, label, share) for label, first, _, share in kept)


def phrase_places(text_words: Sequence[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand one after the other: number of the first word, and label."""
    joined = b" " + b" ".join(text_words) + b" "
    places = []
    for phrase, label in phrases.items():
        wanted = b" " + b" ".join(words(phrase)) + b" "
        word, counted, at = 0, 0, joined.find(wanted)
        while at >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            places.append((word, label))
            at = joined.find(wanted, at + 1)
    return sorted(places)


def license_notices(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """All columns of ``docs`` and a struct ``notices`` with what each text says on licences.

    Its fields are ``n_words``, ``phrases`` (``word``, the number of the first word from
    0, and ``label``, in order) and ``templates`` (``line`` from 0, where the notice
    begins, ``label`` and ``containment``). Null and blank texts have no words and no notices. An input column
    named ``notices`` is replaced. Repeated rows get equal results.
    """
    vocabulary = {w for _, t in templates for w in words(t)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch["text"]:
                own = words(value)
                total.update({w: own.count(w) for w in vocabulary.intersection(own)})
        yield pd.DataFrame({"word": list(total.keys()), "n": list(total.values())})

    counts = docs.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n long")
    frequency = {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    index = TemplateIndex(templates, frequency, min_containment)

    @F.pandas_udf(
        "n_words long, phrases array<struct<word: long, label: string>>, "
        "templates array<struct<line: long, label: string, containment: double>>"
    )
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            lines = [line.translate(_TO_BLANK).split() for line in text_bytes(value).split(b"\n")]
            every = [w for line in lines for w in line]
            ends = list(itertools.accumulate(map(len, lines)))
            found = [
                {"line": bisect.bisect_right(ends, first), "label": label, "containment": share}
                for first, label, share in index.notices(every)
            ]
            places = [{"word": word, "label": label} for word, label in phrase_places(every, phrases)]
            rows.append((len(every), places, found))
        return pd.DataFrame(rows, columns=["n_words", "phrases", "templates"])

    return docs.withColumn("notices", scan(F.col(text)))
