"""Made-up texts for the tests of the training-data operators."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "wh", "ea", "ou", "st", "ly", "nd", "ble"],
    "es": ["ción", "ar", "ue", "os", "ja", "ll", "rr", "mente", "ez", "do", "ñ", "ga"],
}


def prose(seed, words=120, lang="en"):
    """Invented prose, the same for the same seed."""
    pick = random.Random(f"{lang}{seed}")
    made = ["".join(pick.choices(SYLLABLES[lang], k=pick.randint(2, 4))) for _ in range(words)]
    return " ".join(word + ("." if number % 11 == 10 else "") for number, word in enumerate(made))


def doc(number, text, lang="en", source="src0"):
    return (number, text, lang, source, None if text is None else len(text))


#: Texts that are null, empty, blank, very long, repeated or in unusual scripts.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "two words",
    "12 345 --- !!",
    "🎉🎉",
    "İstanbul ΣΊΣΥΦΟΣ straße ﬁn e\u0301te\u0301",
    "tab\tand\u00a0no-break\u2003wide\x0bfeed\x1cunit\x85next",
    "  two  spaces \n and a line \r\n end ",
    "它们 don't I'll we've <|endoftext|> ٣٤٥ ²½",
    "a" * 5000,
    prose("long", 40_000),
    prose("twice"),
    prose("twice"),
]


def odd_docs(spark):
    """One document for each odd text, with columns whose names the operators use too."""
    rows = [(*doc(number, text), "kept", 7) for number, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOC_SCHEMA + ", score string, start int")
