"""Byte-level pair encoding as the ``tokenizers`` library does it, with each stretch of text encoded once.

A stretch ends where no token can go on: before a space that follows a visible character, where a
word meets a punctuation mark or a line end, or where a word begins a line. What a stretch is encoded to depends on
nothing outside it, so repeated ones are looked up. For vocabularies without such safe places
(with a normaliser, another way to split words, or special tokens that hold spaces or
punctuation marks) the whole text is one stretch, and results stay those of the library.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from pitlane.llm.texts import Lists

SIGN = " ,.;:!?\n"
LETTER = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
STRETCH = re.compile(rf"(?s) ?[{LETTER}]++(?![^{SIGN}])|[,.;:!?]++(?![^ ])|[,.;:!?]*+\n(?![^{LETTER}])|.*?[\w!-~](?![^ ])|.+")
JOINABLE = re.compile(r"(?s) .*[\w!-~]")
WHOLE = re.compile(r"(?s).+")
CACHED_STRETCHES = 500_000


class ByteVocabulary:
    """A ``tokenizers`` file; ``plain`` takes the strings of special tokens inside a text for ordinary text."""

    def __init__(self, model: bytes, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.library = Tokenizer.from_str(model.decode())
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = plain
        layout = json.loads(model)
        split = layout["pre_tokenizer"] or {}
        safe = (layout["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"]
                and not split["add_prefix_space"] and layout["model"]["type"] == "BPE" and not layout["model"]["dropout"]
                and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or set(SIGN) & set(t["content"])
                            for t in layout["added_tokens"]))
        self.stretch = STRETCH if safe else WHOLE
        # a byte-level entry has a sign for each byte
        entries = self.library.get_vocab(with_added_tokens=False)
        self.length = np.zeros(self.library.get_vocab_size() + 1, np.int64)
        self.length[list(entries.values())] = list(map(len, entries))
        for t in layout["added_tokens"]:
            self.length[t["id"]] = len(t["content"].encode())
        self.met: dict[str, int] = {}
        self.ids = Lists(np.int32)

    def encode_stretches(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of stretches, end to end, and how many each has.

        Those that begin with a space and end visibly are encoded as one text, in which they don't touch each other.
        """
        alone = [i for i, s in enumerate(new) if self.stretch is WHOLE or not JOINABLE.fullmatch(s)]
        kept = set(alone)
        together = [s for i, s in enumerate(new) if i not in kept]
        encoded = self.library.encode_batch_fast(["".join(together), *(new[i] for i in alone)], add_special_tokens=False)
        ids = np.array(encoded[0].ids, np.int64)
        ends = np.cumsum(np.fromiter((len(s.encode()) for s in together), np.int64, len(together)))
        size = np.diff(np.searchsorted(np.cumsum(self.length[ids]), ends, "right"), prepend=0)
        if not alone:
            return ids, size
        own = [e.ids for e in encoded[1:]]
        lists, order = Lists(), np.empty(len(new), np.int64)
        lists.add(np.r_[ids, list(chain.from_iterable(own))].astype(np.int64), np.r_[size, list(map(len, own))])
        order[[i for i in range(len(new)) if i not in kept] + alone] = np.arange(len(new))
        return lists.joined(order), lists.size[order]

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The numbers in ``ids`` of each text's stretches, valid until the next call."""
        if len(self.met) > CACHED_STRETCHES:
            self.met, self.ids = {}, Lists(np.int32)
        new = list({s for stretches in texts for s in stretches if s not in self.met})
        if new:
            self.ids.add(*self.encode_stretches(new))
            self.met.update(zip(new, range(len(self.met), len(self.met) + len(new)), strict=True))
        return [np.fromiter(map(self.met.__getitem__, s), np.int64, len(s)) for s in texts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        return list(map(self.ids.joined, self.numbers([self.stretch.findall(t) for t in texts])))
