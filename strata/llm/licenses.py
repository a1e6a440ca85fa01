"""Licence statements in texts.

One Aho-Corasick automaton finds the phrases of licence notices and the tag that
announces a licence expression, in one pass over the words of a text.  The
expression after a tag is parsed by the shunting-yard method, with `with` binding
tighter than `and`, and `and` tighter than `or`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Phrases that name a licence, in words, and the label of each.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases from the notices of common licences.
NOTICES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software": "unlicense",
    "gnu free documentation license": "gfdl",
    "gnu gpl": "gpl",
    "gnu lgpl": "lgpl",
    "gnu agpl": "agpl",
    "apache software license": "apache",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "open software license": "osl",
    "academic free license": "afl",
    "boost software license": "bsl",
    "server side public license": "sspl",
    "python software foundation license": "psf",
    "sil open font license": "ofl",
    "open database license": "odbl",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "altered source versions must be plainly marked as such": "zlib",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0 universal": "cc0",
}
#: Families of licence identifiers whose texts ask that changed copies keep their terms.
_SHARE_ALIKE = (
    "agpl apsl cc-by-nc-sa cc-by-sa cddl cecill cpal cpl epl eupl gfdl gpl ipl lgpl mpl ms-rl odbl osl qpl rpl sleepycat sspl"
).split()
#: Other families.
_FREE = (
    "0bsd afl apache artistic blueoak bsd bsl cc-by cc-by-nc cc-by-nc-nd cc-by-nd cc-pddc cc0 curl fsfap ftl hpnd icu isc libpng "
    "mit ms-pl mulanpsl ncsa ntp ofl openssl pddl php postgresql psf python ruby tcl unicode unlicense upl vim w3c wtfpl x11 zlib zpl"
).split()
#: An identifier is its family, alone or followed by a version or variant.  Longer names go first.
_IDENTIFIER = re.compile(r"(%s)(?=$|[+-]|v?\d)" % "|".join(sorted(_SHARE_ALIKE + _FREE, key=len, reverse=True)))
#: Exceptions that let a larger work use the licensed text under other terms.
_EASING = ("autoconf-", "bison-", "classpath-", "font-", "gcc-", "libtool-", "llvm-", "ocaml-lgpl-", "wxwindows-")
_TAG = "spdx license identifier"
#: An expression goes up to the next tag or the end of its line.
_TAG_TEXT = re.compile(rb"spdx-license-identifier[ \t]*:?[ \t]*([^\r\n]*?)(?=spdx-license-identifier|[\r\n]|\Z)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
_BINDING = {"or": 1, "and": 2, "with": 3}

#: Everything but 0-9, a-z and bytes of non-ASCII characters parts words; A-Z counts as a-z.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))

_TYPE = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
_EXPRESSIONS = pa.list_(pa.struct([("text", pa.string()), ("labels", pa.list_(pa.string())), ("permissive", pa.bool_())]))


@dataclass(frozen=True)
class Terms:
    """What an expression comes to: the licences it names, and if some choice among them has no share-alike terms."""

    labels: frozenset[str]
    permissive: bool


def _licence(identifier: str) -> Terms | None:
    """Terms of one identifier in lower case; None for any other word.  Those of a licence of one's own aren't known to be free."""
    if identifier.startswith("licenseref-"):
        return Terms(frozenset([identifier]), False)
    family = _IDENTIFIER.match(identifier)
    return Terms(frozenset([family[1]]), family[1] not in _SHARE_ALIKE) if family else None


def _apply(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":  # an exception names no licence, and may ease the terms of the one before it
        return Terms(left.labels, left.permissive or right.permissive)
    both = left.labels | right.labels
    return Terms(both, left.permissive and right.permissive if operator == "and" else left.permissive or right.permissive)


def evaluate(expression: str) -> Terms | None:
    """Terms of the licence expression that a text starts with; None if it starts with none.

    It ends where a licence or an operator can't follow, as before a comment's
    end or a word that is no licence identifier.  A final operator without a licence after it, and brackets left open,
    are ignored.
    """
    values: list[Terms] = []
    operators: list[str] = []

    def reduce() -> None:
        right = values.pop()
        values.append(_apply(operators.pop(), values.pop(), right))

    wants_licence, end = True, 0
    for token in _TOKEN.finditer(expression):
        word = token[0].lower()
        if expression[end:token.start()].strip():
            break
        end = token.end()
        if wants_licence and word == "(":
            operators.append(word)
        elif wants_licence and operators and operators[-1] == "with" and word != ")":
            values.append(Terms(frozenset(), word.startswith(_EASING)))
            wants_licence = False
        elif wants_licence and (terms := _licence(word)):
            values.append(terms)
            wants_licence = False
        elif not wants_licence and word in _BINDING:
            while operators and _BINDING.get(operators[-1], 0) >= _BINDING[word]:
                reduce()
            operators.append(word)
            wants_licence = True
        elif not wants_licence and word == ")" and "(" in operators:
            while operators[-1] != "(":
                reduce()
            operators.pop()
        else:
            break
    if wants_licence:
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            reduce()
    return values[0] if values else None


def _scanned(batches, phrases: dict[str, str]):
    automaton = ahocorasick.Automaton()
    for phrase in [*phrases, _TAG]:
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    for batch in batches:
        counts, notices, expressions = [], [], []
        for value in batch.column("text"):
            raw = (value.as_py() or "").encode()
            words = raw.translate(_WORDS).split()
            text = b" %s " % b" ".join(words)
            counts.append(len(words))
            found, seen, word, tagged = [], 0, 0, False
            for end, phrase in automaton.iter(text.decode("latin-1")):
                start = end - len(phrase.encode()) - 1
                if start >= seen:
                    word, seen = word + text.count(b" ", seen, start), start
                at = word if start == seen else text.count(b" ", 0, start)
                if phrase == _TAG:
                    tagged = True
                else:
                    found.append({"phrase": phrase, "label": phrases[phrase], "word": at})
            notices.append(found)
            tags = [m[1].decode(errors="replace") for m in _TAG_TEXT.finditer(raw)] if tagged else []
            expressions.append([{"text": t, "labels": sorted(terms.labels), "permissive": terms.permissive}
                                for t in tags if (terms := evaluate(t))])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(notices, _TYPE), pa.array(expressions, _EXPRESSIONS)],
                                         names=["doc_id", "n_words", "notices", "expressions"])


def scan(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, n_words, notices, expressions) for each row of `docs` (doc_id, text); other columns are left out.

    notices: every place where a phrase's words stand one after the other, as
    its first word's number from 0; places may overlap.  Phrases, mapped to
    labels, are lower-case words parted by single spaces; `NAMES` and `NOTICES`
    if not given.  expressions: the expression after each identifier tag, the
    labels of its licences, and whether it can be met without share-alike
    terms.  A null text is like an empty one.
    """
    phrases = phrases or NAMES | NOTICES
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scanned(batches, phrases),
        f"doc_id {kind}, n_words long, notices array<struct<phrase: string, label: string, word: long>>, "
        "expressions array<struct<text: string, labels: array<string>, permissive: boolean>>")
