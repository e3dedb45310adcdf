"""Fast encoding with byte-level BPE vocabularies."""

from __future__ import annotations

import json
from collections.abc import Callable

# How byte-level vocabularies split a text before they merge bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that these vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def encoder(definition: str, special: bool = False) -> Callable[[str], list[int]]:
    """The ids of a text; with ``special``, the names of special tokens in it stand for those tokens.

    ``definition`` is the JSON of a byte-level BPE tokenizer.  Where the ids of
    its merged tokens ascend with the merges' ranks, the ids serve as ranks and
    a faster encoder gives the same result; other files are used as they are.
    """
    content = json.loads(definition)
    letters, vocabulary = byte_letters(), content["model"]["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in content["model"]["merges"]]
    first = content.get("pre_tokenizer") or {}
    usual = first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space") and not content.get("normalizer")
    if usual and all(a < b for a, b in zip(merged, merged[1:])):
        import tiktoken

        names = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in names}
        own = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=names)
        plain = own.encode_ordinary
        return (lambda text: own.encode(text, allowed_special="all") if any(n in text for n in names) else plain(text)) if special else plain
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not special
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
