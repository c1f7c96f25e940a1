"""A weighted lexicon of abusive terms, matched against normalized text with Aho-Corasick."""

import unicodedata
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import ahocorasick
import regex

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈаеорсухѕіј", "ABEKMHOPCTYXSIJaeopcyxsij")),
    **dict(zip("вкмнт", "bkmht")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "ABEZHIKMNOPTYXaeikvoptux")),
}
# Soft hyphen and zero-width characters, which can invisibly split a word.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")

_OBFUSCATED_CHARS = regex.compile(f"[{''.join(_HOMOGLYPHS)}{_INVISIBLE}]")
_LEETSPEAK_RUN = regex.compile(r"[0134578@$!]+")
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")

# Smoothing constant added to the word count, so that one match can't saturate a short text's score.
_PADDING_WORDS = 100
_STEEPNESS = 3


def _decode_leetspeak(run: "regex.Match") -> str:
    """Decode a leetspeak run: symbols only before a letter, and digits only adjacent to one."""
    text = run.string
    start = run.start()
    end = run.end()
    follows_letter = text[start - 1 : start].isalpha()
    if text[end : end + 1].isalpha():
        return (run[0] if follows_letter else run[0].lstrip("!@")).translate(
            _LEETSPEAK_TABLE
        )
    return (
        run[0].rstrip("@$!").translate(_LEETSPEAK_TABLE) if follows_letter else run[0]
    )


def normalize_words(text: str) -> list[str]:
    """Tokenize text into lowercase words, replacing homoglyphs and leetspeak with plain letters."""
    text = unicodedata.normalize("NFKC", text)
    if not text.isascii():
        text = _OBFUSCATED_CHARS.sub(lambda match: _HOMOGLYPHS.get(match[0], ""), text)
    return _WORD.findall(_LEETSPEAK_RUN.sub(_decode_leetspeak, text.lower()))


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus an allowlist of benign phrases within which matches are ignored.

    A term is a word, a phrase, or a stem with a trailing '*' wildcard matching one or more letters.
    A text scores 0.5 when its density (weight per word) equals `midpoint`.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    midpoint: float = 0.008

    def score(self, density):
        """Convert a density, given as numeric values or a Column, to a score between 0 and 1."""
        odds = (density / self.midpoint) ** _STEEPNESS
        return odds / (1 + odds)


# Common English insults and their benign uses, for bootstrapping when labelled data is scarce.
SEED_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole", "bastard", "dumbass", "idiot", "imbecile", "moron"], 1.0
        ),
        **dict.fromkeys(
            ["idiot*", "jerk", "loser", "pathetic", "scum", "shut up", "stupid"], 0.6
        ),
        "kill yourself": 2.0,
    },
    exceptions=(
        *("idiot proof", "jerk chicken", "keep it simple stupid", "knee jerk"),
        *("pathetic fallacy", "pond scum", "soap scum"),
    ),
)


def _term_to_pattern(term: str) -> str:
    return " " + " ".join(normalize_words(term)) + ("" if term.endswith("*") else " ")


class LexiconMatcher:
    """Finds all of a lexicon's terms and exceptions in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        for term, weight in {
            **lexicon.weights,
            **dict.fromkeys(lexicon.exceptions),
        }.items():
            if (pattern := _term_to_pattern(term)).strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the smoothed weight per word, counting the highest-weight match at each start."""
        if not len(self._automaton):
            return 0.0
        words = normalize_words(text)
        normalized = f" {' '.join(words)} "
        weights = {}
        excluded_offsets = set()
        for end, (length, weight) in self._automaton.iter(normalized):
            start = end + 1 - length
            if weight is None:
                excluded_offsets.update(range(start, end))
            elif not normalized.startswith(" ", end + 1):
                weights[start] = max(weight, weights.get(start, 0.0))
        total = sum(
            weight for start, weight in weights.items() if start not in excluded_offsets
        )
        return total / (len(words) + _PADDING_WORDS)
