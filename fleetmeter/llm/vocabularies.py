"""Encoders of the public vocabularies in a folder that every executor has."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

#: The split pattern published with the byte-level vocabulary, and its special token.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END = {"<|endoftext|>": 50256}


@lru_cache(maxsize=4)
def byte_level_tokens(folder: str) -> dict[bytes, int]:
    """Bytes of every token of the byte-level BPE vocabulary, with its id."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def byte_level_encoder(folder: str, special: bool = True) -> Callable[[str], list[int]]:
    """Text to ids of the byte-level BPE vocabulary. With `special`, its special token counts where a
    text spells it out; without, such text is ordinary."""
    import tiktoken

    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=byte_level_tokens(folder), special_tokens=_END)

    @lru_cache(maxsize=1)
    def slow():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        tokenizer.encode_special_tokens = not special
        return tokenizer

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all") if special else fast.encode_ordinary(text)
        except (ValueError, BaseExceptionGroup):  # very long runs of white space exceed its matcher's limit
            return slow().encode(text, add_special_tokens=False).ids
    return encode


@lru_cache(maxsize=4)
def piece_processor(folder: str):
    """The sentence-piece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


@lru_cache(maxsize=4)
def piece_tokens(folder: str) -> list[bytes]:
    """Bytes of every piece by id: U+2581 stands for a space, <0xHH> for a byte."""
    model = piece_processor(folder)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
