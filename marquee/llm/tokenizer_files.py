"""Finds and loads tokenizer files, and caches what workers build from them."""

from __future__ import annotations

import os
from functools import lru_cache

from marquee.llm.bpe import PrefixMachine, Vocabulary, rank_file_vocabulary, tokenizer_json_vocabulary


def tokenizer_content(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    return tokenizer_json_vocabulary(content) if content.lstrip()[:1] == b"{" else rank_file_vocabulary(content)


@lru_cache(maxsize=2)
def prefix_machine(content: bytes) -> PrefixMachine:
    """One machine for each tokenizer and worker process; later tasks reuse what it has learnt."""
    return PrefixMachine(vocabulary(content))
