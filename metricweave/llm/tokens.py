"""Exact token ids from a ``tokenizers`` file, remembering pieces already seen.

A byte-pair tokenizer first cuts a text into pieces and merges inside each
piece, so a text's ids are the ids of its pieces in order.  Words repeat far
more often than the library can encode them; :class:`PieceEncoder` keeps the
ids of pieces it has met and asks the library only for new ones.

Texts are cut only where the library's own cut is certain: before white space
that follows something else, and between a Latin letter or digit and a
punctuation mark.  (A capital I with a dot is no such letter: in lower case its dot stands alone
and joins the mark.)  Texts with unusual white space around such a place, and
tokenizers whose rules may look across it, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

_SPACE = r"\t\n\x0b\x0c\r "
_PIECES = re.compile(
    rf"[{_SPACE}]*(?:[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ]++(?=[,.;:!?])|[^{_SPACE}]+)|[{_SPACE}]+"
).findall
# White space outside ASCII, directly before ASCII white space: one run for
# the library, so the text may not be cut there.
_MIXED_SPACE = re.compile(
    rf"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][{_SPACE}]").search

MAX_PIECES = 900_000  # bounds the memory of one worker's remembered pieces (about 200 MB)

_encoders: dict[tuple[str, str], "PieceEncoder"] = {}


def load_tokenizer(path: str):
    """The library's tokenizer without truncation or padding, one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _cuts_at_space(config: dict) -> bool:
    """Whether pieces never span the places where texts are cut."""
    pre = config.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    words = any(s.get("type") == "ByteLevel" and s.get("use_regex") or
                s.get("type") == "Split" and r"[^\s\p{L}\p{N}]+" in (s.get("pattern") or {}).get("Regex", "") for s in steps)
    plain = not any(s.get("add_prefix_space") for s in steps)
    added = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"[\s,.;:!?]", t["content"]))
                for t in config.get("added_tokens", []))
    return config["model"]["type"] == "BPE" and not config["model"].get("dropout") and words and plain and added


class PieceEncoder(dict):
    """Maps a piece to ``value(ids)``; ``encode`` returns those of a text."""

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        super().__init__()
        self.tokenizer, self.value = load_tokenizer(path), value
        with open(path, encoding="utf-8") as file:
            self.cut = _cuts_at_space(json.load(file))

    def __missing__(self, piece: str):
        found = self.value(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str) -> list:
        if self.cut and not (not text.isascii() and _MIXED_SPACE(text)):
            return list(map(self.__getitem__, _PIECES(text)))
        return [self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)]


def _little_endian(ids: list[int]) -> bytes:
    from array import array
    import sys

    out = array("I", ids)
    if sys.byteorder != "little":
        out.byteswap()
    return out.tobytes()


def id_encoder(path: str) -> Callable[[str], bytes]:
    """Function from a text to its ids as little-endian unsigned 32-bit integers."""
    key = (path, "ids")
    if key not in _encoders:
        _encoders[key] = PieceEncoder(path, _little_endian)
    encoder = _encoders[key]
    return lambda text: b"".join(encoder.encode(text))


def count_encoder(path: str) -> PieceEncoder:
    """Encoder whose values are token counts."""
    key = (path, "count")
    if key not in _encoders:
        _encoders[key] = PieceEncoder(path, len)
    return _encoders[key]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
