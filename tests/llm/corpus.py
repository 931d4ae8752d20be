"""Synthetic text and edge-case documents for testing the corpus operators."""

import random
import re

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_LANGUAGES = {
    "en": ("the of and to a in is it", "th er on an re he ing ed sh ly"),
    "de": ("der die und zu den von ist ein", "sch ung keit ver ge pf tz ü ach lich"),
    "fr": ("le la les et des un que est", "eau oi é ment aux ç ier elle tre è"),
}


def prose(seed: int, length: int = 120, lang: str = "en") -> str:
    """Generate sentences of stop words and random words built from the language's syllables."""
    rng = random.Random(seed)
    stop_words, syllables = map(str.split, _LANGUAGES[lang])
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        )
        for _ in range(length)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, length, 10)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls in every column, empty and very long texts, unusual whitespace, duplicate rows and duplicate ids.
EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\v\f"),
    make_document(4, "One"),
    make_document(5, "É é x\x1c\x85 \0 😀's <|endoftext|>"),
    make_document(6, prose(6), lang=None),
    make_document(7, prose(7), source=None),
    make_document(8, prose(8)),
    make_document(8, prose(8)),
    make_document(8, prose(9)),
    make_document(-9, prose(8)),
    make_document(None, prose(10)),
    make_document(None, None, None, None),
    make_document(11, prose(11, 70_000)),
    make_document(12, "a" * 200_000),
    make_document(13, "same line\n\n \nsame line\r\nsame line\n \n" * 20, lang="xx"),
]
