"""Token ids of texts, encoded with a tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costlane.llm.process_cache import cached

# Distinct words whose ids a worker keeps, about 60 MB.
CACHED_WORDS = 300_000

# Where a Latin letter meets an ASCII mark. An apostrophe may belong to the letters after
# it, and the small form of U+0130 ends with a dot that belongs to the marks.
_MARK = r"[!-&(-/:-@\[-`{-~]"
_BORDERS = (rf"([^\P{{Latin}}\x{{130}}])({_MARK})", rf"({_MARK})(\p{{Latin}})")


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens.

    Some tokenizers drop white space and never join characters across it. With
    those each distinct word is encoded once, and texts are put together from
    their words' ids; the others encode whole texts. If the tokenizer also folds
    case and parts letters from ASCII marks, words are told apart without either, and
    new words are encoded many at a time: the ids that end a word show where to cut."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._whole("Ab's") + self._whole("1c.") == self._whole(" Ab's \n\t1c. ")
        self.folds = self.by_word and all(self._whole(text) == self._whole(apart) for text, apart in (
            ("Training.", "training ."), ("xQzvkjw,A", "xqzvkjw , a"), ("(É..b'S)-c", "( É .. b's )- c"), ("#'t$", "#'t $")))
        ends = [place for token, place in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[ends] = True
        self._forget()

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        ids = np.array(self._whole(" ".join(words)), np.uint32)
        ends = np.flatnonzero(self.ends_word[ids])
        # Every word has an end, so with as many ends as words each has one, its last id.
        if len(ends) == len(words) and ends[-1] == len(ids) - 1:
            return ids, np.diff(ends, prepend=-1)
        if len(words) == 1:
            return ids, np.array([len(ids)])
        found = [self._words(words[: len(words) // 2]), self._words(words[len(words) // 2:])]
        return tuple(map(np.concatenate, zip(*found)))

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)

    def _learn(self, words: list[str]) -> None:
        # Words of letters have one end each; the others would only spoil their company.
        words = sorted(words, key=str.isalpha)
        single = sum(not word.isalpha() for word in words)
        found = [self._words(words[at: at + 1]) for at in range(single)]
        found += [self._words(words[at: at + 256]) for at in range(single, len(words), 256)]
        ids, lengths = map(np.concatenate, zip(*found))
        known, used = len(self.places), int(self.ends[len(self.places)])
        ends = used + np.cumsum(lengths)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(int(ends[-1]), len(self.ids)), np.uint32)])
        if known + len(words) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(max(len(words), len(self.ends)) + 1, np.int64)])
        self.ids[used: ends[-1]] = ids
        self.ends[known + 1: known + 1 + len(words)] = ends
        self.places.update(zip(words, range(known, known + len(words))))

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = [text or "" for text in texts]
        if not self.by_word:
            return [np.array(code.ids, np.uint32)
                    for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        whole = pa.array(texts, pa.large_string())
        apart = {}  # texts that spell out a special token, which is one token however written
        if self.folds:
            apart = {i: np.array(self._whole(texts[i]), np.uint32) for token in self.special
                     for i in np.flatnonzero(pc.match_substring(whole, token)).tolist()}
            whole = pc.ascii_lower(whole)
            for border in _BORDERS:
                whole = pc.replace_substring_regex(whole, border, r"\1 \2")
        words = pc.ascii_split_whitespace(whole)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.places) + len(distinct) > CACHED_WORDS:
            self._forget()
        if new := [word for word in distinct if word not in self.places]:
            self._learn(new)
        places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        places = places[coded.indices.to_numpy(zero_copy_only=False)]
        begins = self.ends[places]
        lengths = self.ends[places + 1] - begins
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])]
        cuts = ends[words.offsets.to_numpy()]
        return [apart.get(i, ids[first:last]) for i, (first, last) in enumerate(zip(cuts[:-1], cuts[1:]))]


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each process."""
    return cached(("encoder", path), lambda: TextEncoder(path))
