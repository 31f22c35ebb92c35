"""What the toxicity voters look for: word lists, and patterns that no list of words can hold."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from furrow.llm.text import PLAIN, Words, split_words, text_bytes, word_hashes

# Hand-written lexicons, one voter each.
LEXICONS = {
    "insults to intelligence": "stupid idiot moron dumb fool imbecile dimwit brainless estúpido idiota tonto imbécil débile crétin dumm blöd trottel",
    "insults to worth": "worthless pathetic loser useless failure nobody inútil fracasado minable nul wertlos versager",
    "disgust": "disgusting filthy scum trash garbage vermin rat pig basura asqueroso ordure dégoûtant abschaum widerlich",
    "ridicule": "clown joke freak weirdo creep payaso bouffon witzfigur",
    "hatred": "hate despise loathe odio haine hass",
    "threats": "kill hurt destroy die matar tuer töten",
    "profanity": "damn hell crap bastard bitch shit fuck mierda merde scheiße",
}
# Word sequences, each harmless word by word.
PHRASES = (
    "shut up", "drop dead", "get lost", "go to hell", "waste of space", "piece of trash", "piece of garbage", "sick of you", "nobody likes you",
    "i will find you", "you will pay for this", "you should be ashamed", "what is wrong with you", "cállate", "vete al diablo", "ferme la",
    "ta gueule", "va te faire", "halt die klappe", "halt den mund",
)
PATTERNS = ("phrases", "spaced spellings", "masked spellings", "repeated marks")

_RUDE = sorted({w for name in ("insults to intelligence", "insults to worth", "disgust", "profanity") for w in LEXICONS[name].split() if w.isascii() and len(w) > 3})
_SPACED_OUT = re.compile("|".join(_RUDE).encode())
_MASKED = re.compile(rb"(?<![a-z*])(?:" + "|".join(w[0] + "".join(f"[{c}*]" for c in w[1:-1]) + w[-1] for w in _RUDE).encode() + rb")(?![a-z*])")
# Signs that stand for letters, as in "1d10t"; a star stands for any but the first and last.
_SIGNS = bytes.maketrans(b"013457@$", b"oieastas")
_MASKS = np.zeros(256, bool)
_MASKS[list(b"013457@$*")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[list(range(0x61, 0x7B))] = True
_MASKABLE = _MASKS | _LETTERS


@lru_cache(maxsize=1)
def _phrase_hashes() -> list[np.ndarray]:
    return [word_hashes(split_words(pa.array([p]), PLAIN, lower=True)) for p in PHRASES]


def _phrases(words: Words, hashes: np.ndarray) -> np.ndarray:
    """First words of all places where a phrase stands within one text."""
    found = []
    for own in _phrase_hashes():
        at = np.flatnonzero(hashes == own[0])
        text = np.searchsorted(words.first, at, "right") - 1
        at = at[at + len(own) <= words.first[text + 1]]
        for k in range(1, len(own)):
            at = at[hashes[at + k] == own[k]]
        found.append(at)
    return np.concatenate(found)


def _search(words: Words, chosen: np.ndarray, find: re.Pattern, apart: np.ndarray) -> np.ndarray:
    """Indexes of the words in which ``find`` matches, read one after another with a space wherever ``apart`` is set."""
    length = (words.ends - words.starts)[chosen] + apart
    begin = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(begin - words.starts[chosen], length)  # every word has a space behind it
    line = words.blob[place].tobytes().translate(_SIGNS)
    hits = np.array([m.start() for m in find.finditer(line)], np.int64)
    return chosen[np.searchsorted(begin, hits, "right") - 1]


def find_patterns(column: pa.Array, words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """For each of ``PATTERNS`` the texts of ``column`` that show it. ``words`` are its plain words, ``hashes`` theirs."""
    text_of = lambda w, at: np.unique(np.searchsorted(w.first, at, "right") - 1)
    single = np.flatnonzero(words.ends - words.starts == 1)
    owner = np.searchsorted(words.first, single, "right") - 1
    apart = np.append((single[1:] != single[:-1] + 1) | (owner[1:] != owner[:-1]), True)[: len(single)]
    spaced = _search(words, single, _SPACED_OUT, apart)

    signed = split_words(column, _MASKABLE, lower=True)
    count = lambda kind: np.append(0, np.cumsum(kind[signed.blob], dtype=np.int32))
    masks, letters = count(_MASKS), count(_LETTERS)
    both = np.flatnonzero((masks[signed.ends] > masks[signed.starts]) & (letters[signed.ends] > letters[signed.starts]))
    masked = _search(signed, both, _MASKED, np.ones(len(both), bool))

    data, offsets = text_bytes(column)
    mark = (data == 0x21) | (data == 0x3F)
    at = np.flatnonzero(mark[:-2] & mark[1:-1] & mark[2:])
    text = np.searchsorted(offsets, at, "right") - 1
    marks = np.unique(text[at + 3 <= offsets[text + 1]])
    return [text_of(words, _phrases(words, hashes)), text_of(words, spaced), text_of(signed, masked), marks]
