"""French word stems and stop words as column expressions.

The stemmer is light: it takes one ending off a word, the longest of a short list, as
long as enough of the word remains.  That joins plurals, feminine forms and the common
forms of a verb, which is what a bag of words gains from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters that must remain of a word.
MIN_STEM = 3

#: Endings of nouns, adjectives and verbs.
ENDINGS = [
    "e", "s", "x", "es", "é", "ée", "és", "ées", "er", "ez", "ent", "ant", "ants", "ante", "antes", "ait", "aient", "ais",
    "era", "erait", "eront", "ir", "it", "ie", "ies", "is", "ise", "ises", "issent", "issant", "aux", "al", "ale", "ales",
    "eur", "eurs", "euse", "euses", "eux", "if", "ifs", "ive", "ives", "ique", "iques", "iste", "istes", "isme", "ité", "ités",
    "ment", "ments", "ement", "ements", "tion", "tions", "ation", "ations", "ateur", "ateurs", "atrice", "atrices",
    "ance", "ances", "ence", "ences", "able", "ables", "ible", "ibles", "ien", "iens", "ienne", "iennes",
]

#: Words that hold a sentence together but tell nothing about it.
STOP_WORDS = [
    "le", "la", "les", "un", "une", "des", "du", "de", "au", "aux", "ce", "cet", "cette", "ces", "mon", "ma", "mes", "ton",
    "ta", "tes", "son", "sa", "ses", "notre", "nos", "votre", "vos", "leur", "leurs", "je", "tu", "il", "elle", "on", "nous",
    "vous", "ils", "elles", "me", "te", "se", "lui", "eux", "qui", "que", "quoi", "dont", "où", "et", "ou", "mais", "donc",
    "or", "ni", "car", "si", "comme", "quand", "lorsque", "puisque", "dans", "en", "sur", "sous", "par", "pour", "avec",
    "sans", "chez", "vers", "entre", "depuis", "pendant", "avant", "après", "contre", "selon", "ne", "pas", "plus", "très",
    "aussi", "ainsi", "encore", "déjà", "est", "sont", "était", "étaient", "être", "été", "sera", "seront", "ai", "as", "ont",
    "avait", "avaient", "avoir", "eu", "aura", "auront", "fait", "faire", "tout", "tous", "toute", "toutes", "même", "mêmes",
    "autre", "autres", "qu", "jusqu", "lorsqu", "puisqu",
]


def stems(tokens: Column) -> Column:
    """The stems of lower-cased tokens, without stop words."""
    # The earliest place from which an ending reaches the end of the word gives the longest one.
    pattern = rf"(?<=.{{{MIN_STEM}}})(?:{'|'.join(ENDINGS)})$"
    kept = F.filter(tokens, lambda t: ~t.isin(STOP_WORDS))
    return F.transform(kept, lambda t: F.regexp_replace(t, pattern, ""))
