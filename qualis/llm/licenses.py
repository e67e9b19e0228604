"""Licence notices in documents, also where a few letters differ.

A notice may have some edits. It is split into one part more than that, so one
part of every occurrence is intact: exact search for the parts finds all
candidates. Each is then verified by the regex library's bounded-error
matching, which also tells where the notice begins and ends.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from qualis.llm.text import blocks, letter_words, utf8

#: Short notices (lower-case words) and the label of the licence that each names.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
}
#: One edit is allowed for so many letters.
LETTERS_PER_EDIT = 10
MATCH = pa.struct([("notice", pa.string()), ("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("edits", pa.int32()), ("similarity", pa.float64())])


@cache
def _search(notice: str) -> tuple[bytes, list[tuple[int, bytes]], int, regex.Pattern]:
    """The notice, its parts with their offsets, the allowed edits and the pattern."""
    words = notice.encode()
    edits = len(words) // LETTERS_PER_EDIT
    cuts = [len(words) * i // (edits + 1) for i in range(edits + 2)]
    parts = [(a, words[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return words, parts, edits, regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(words, literal_spaces=True), edits))


def find(text: bytes) -> tuple[int, list[dict]]:
    """Number of words of a text, and its notices in order."""
    words = letter_words(text)
    line = b" " + b" ".join(words) + b" "
    found: list[tuple[int, int, int, str]] = []
    for notice in NOTICES:
        exact, parts, edits, pattern = _search(notice)
        starts = set()
        for offset, part in parts:
            at = line.find(part)
            while at >= 0:
                starts.add(at - offset)
                at = line.find(part, at + 1)
        whole = sorted(s for s in starts if s > 0 and line[s - 1 : s + len(exact) + 1] == b" " + exact + b" ")
        found += [(s, s + len(exact), 0, notice) for s in whole]
        taken = {(s, s + len(exact)) for s in whole}
        for start in sorted(starts.difference(whole)) if edits else ():
            near = pattern.search(line, max(0, start - edits - 1), start + len(exact) + edits + 1)
            if near and line[near.start()] != 32 and line[near.end() - 1] != 32 and not any(a < near.end() and near.start() < b for a, b in taken):
                taken.add(near.span())
                found.append((*near.span(), sum(near.fuzzy_counts), notice))
    matches, word, seen = [], 0, 1
    for start, end, edits, notice in sorted(found):
        word += line.count(b" ", seen, start)
        seen = start
        matches.append({"notice": notice, "label": NOTICES[notice], "first": word, "last": word + line.count(b" ", start, end), "edits": edits, "similarity": 1 - edits / len(notice)})
    return len(words), matches


def scan(text: Column | str) -> Column:
    """``n_words`` and ``matches`` of a text column. Each match has the
    ``notice``, its ``label``, ``first`` and ``last`` word (from 0), ``edits``
    (changed letters; 0: word for word) and ``similarity`` (1 less edits per letter).

    Words are runs of letters, digits and non-ASCII characters, and notices may
    run across line breaks and punctuation. NULL and empty texts have no words."""

    @F.arrow_udf("struct<n_words:bigint,matches:array<struct<notice:string,label:string,first:bigint,last:bigint,edits:int,similarity:double>>>")
    def notices(column: pa.Array) -> pa.Array:
        counts, matches = [], []
        for block in blocks(column):
            for data in utf8(block):
                n, found = find(data)
                counts.append(n)
                matches.append(found)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(matches, pa.list_(MATCH))], ["n_words", "matches"])

    return notices(text)
