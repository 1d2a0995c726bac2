"""Find licence notices in texts with a suffix automaton over licence templates.

The automaton knows every run of words of every template.  A text is streamed
through it, which gives for each word the longest run ending there that occurs in
a template (its matching statistics).  Runs that cannot be extended are chained in
template order into spans; a span counts when it covers enough of its template.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import utf8
from ledgerlake.sources.tables import read_table

# Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Standard notices, by label: what authors are told to put into their files.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("public-domain", "This work has been dedicated to the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]
MIN_RUN = 3
# Paragraphs of licence texts are joined up to this many words, as short ones also occur elsewhere.
MIN_SECTION = 15
COVERAGE = 0.8
MAX_GAP = 8
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters, A-Z in lower case."""
    return _WORD.findall(text.lower())


def text_sections() -> list[tuple[str, str]]:
    """The licence texts beside this module, by label, in sections of one or more paragraphs.

    A partial copy of a licence so covers the sections that it holds.  The disclaimer
    that MIT, Boost and Unlicense texts share is left out, as it names none of them.
    """
    out = []
    for file in sorted((files(__package__) / "licence_texts").iterdir(), key=lambda x: x.name):
        if file.name.endswith(".txt"):
            section = ""
            for paragraph in re.split(r"\n\s*\n", file.read_text("utf-8")):
                section += f" {paragraph}"
                if len(words(section.encode())) >= MIN_SECTION:
                    out.append((file.name[:-4].split("_")[0], section))
                    section = ""
    return out


class SuffixAutomaton:
    """A generalised suffix automaton over word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _add(self, length: int, following: dict[int, int]) -> int:
        self.next.append(dict(following))
        self.link.append(0)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        """The state of exactly the runs that end in ``word`` after ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.next[target])
        self.link[copy], self.link[target] = self.link[target], copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new, state = self._add(self.length[last] + 1, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = 0 if state < 0 else self._split(state, self.next[state][word], word)
        return new

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each position: its index, the state and the length of the longest run ending there."""
        state = length = 0
        for at, word in enumerate(sequence):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield at, state, length


class LicenceScanner:
    """Finds covered template spans and licence phrases in word lists."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, coverage: float = COVERAGE):
        split = [words(text.encode()) for _, text in templates]
        self.labels, self.sizes, self.coverage = [label for label, _ in templates], [len(x) for x in split], coverage
        phrases = [phrase.encode().split() for phrase in PHRASES]
        self.codes = {word: i for i, word in enumerate(dict.fromkeys(w for x in [*split, *phrases] for w in x))}
        sequences = [[self.codes[word] for word in x] for x in split]
        self.automaton = SuffixAutomaton(sequences)
        self.phrases = [([self.codes[word] for word in x], label) for x, label in zip(phrases, PHRASES.values())]
        self.runs = np.unique([self._run(np.array(x))[i] for x in sequences for i in range(len(x) - MIN_RUN + 1)])

    def _run(self, codes: np.ndarray) -> np.ndarray:
        """One number per run of three words, negative with an unknown word."""
        a, b, c = codes[:-2].astype(np.int64), codes[1:-1], codes[2:]
        n = len(self.codes)
        return np.where((a < 0) | (b < 0) | (c < 0), -1, (a * n + b) * n + c)

    def scan(self, found: list[bytes]):
        """Phrases as ``(start, label)``, spans as ``(start, end, label, coverage)`` and the best coverage."""
        codes = np.fromiter((self.codes.get(word, -1) for word in found), np.int32, len(found))
        phrases = []
        for phrase, label in self.phrases:
            at = np.flatnonzero(codes[len(phrase) - 1:] == phrase[-1])
            for i, code in enumerate(phrase[:-1]):
                at = at[codes[at + i] == code]
            phrases += [(int(i), label) for i in at]
        # Only stretches whose every three words occur in a template can hold a long match.
        runs = self._run(codes) if len(codes) >= MIN_RUN and len(self.runs) else np.empty(0, int)
        hits = np.flatnonzero(self.runs[np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)] == runs)
        found_in = defaultdict(list)
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else []:
            first, stretch = int(part[0]), codes[part[0]:part[-1] + MIN_RUN].tolist()
            stats = [*self.automaton.matches(stretch), (len(stretch), 0, 0)]
            for (at, state, length), (_, _, after) in zip(stats, stats[1:]):
                if length >= MIN_RUN and after <= length:  # it cannot be extended
                    for template, end in self.automaton.ends[state]:
                        found_in[template].append((first + at + 1 - length, first + at + 1, end + 1 - length, end + 1))
        spans, best = [], 0.0
        for template, matches in found_in.items():
            for start, end, covered in self._chains(sorted(matches)):
                share = covered / self.sizes[template]
                best = max(best, share)
                if share >= self.coverage:
                    spans.append((start, end, self.labels[template], share))
        return phrases, spans, best

    @staticmethod
    def _chains(matches: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int]]:
        """Join matches that follow each other in text and template: start, end and words covered."""
        open_chains: list[list[int]] = []
        for start, end, low, high in matches:
            for chain in open_chains:
                if start >= chain[1] and start - chain[1] <= MAX_GAP and low >= chain[2]:
                    chain[1:] = end, high, chain[3] + end - start
                    break
            else:
                open_chains.append([start, end, high, end - start])
            for chain in [x for x in open_chains if start - x[1] > MAX_GAP]:
                open_chains.remove(chain)
                yield chain[0], chain[1], chain[3]
        yield from ((x[0], x[1], x[3]) for x in open_chains)


@lru_cache(maxsize=1)
def standard_scanner() -> LicenceScanner:
    """A scanner for the standard notices and all sections of the licence texts, built once per worker process."""
    return LicenceScanner([*TEMPLATES, *text_sections()])


_SPAN = "array<struct<start: long, end: long, label: string, coverage: double>>"


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per document ``id``, ``n_words``, ``phrases``, ``spans`` and ``score``, the best coverage.

    Without ``templates``, the standard notices and all sections of the licence texts
    are searched.  Positions count words from 0.  Null and empty texts have no words and find nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        scanner = standard_scanner() if templates is None else LicenceScanner(templates)
        for batch in batches:
            rows = []
            for text in utf8(batch.column(1)):
                found = words(text)
                phrases, spans, best = scanner.scan(found)
                rows.append((len(found), [dict(zip(("start", "label"), x)) for x in phrases],
                             [dict(zip(("start", "end", "label", "coverage"), x)) for x in spans], min(best, 1.0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 4, types))],
                names=["id", "n_words", "phrases", "spans", "score"])

    label, place = pa.field("label", pa.string()), pa.field("start", pa.int64())
    types = [pa.int64(), pa.list_(pa.struct([place, label])),
             pa.list_(pa.struct([place, pa.field("end", pa.int64()), label, pa.field("coverage", pa.float64())])), pa.float64()]
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T.StructType.fromDDL(
        f"n_words long, phrases array<struct<start: long, label: string>>, spans {_SPAN}, score double")])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(run, schema)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and labels."""
    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licences(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "spans.label")).alias("labels"), "score")
