"""Encode conversations as token sequences with a loss mask, and decode them again.

A turn is ``<|im_start|>`` role, newline, content ``<|im_end|>`` newline. Role and content are encoded
separately and special tokens are inserted by reserved id, so no token crosses a mask boundary and
content can never produce a special token. Special token strings in content are also escaped, which
keeps the decoded text safe for tools that tokenize it again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, isnotnull
from tiktoken import Encoding

from wardlight.llm import vocabulary
from wardlight.llm.batches import (
    SLICE_BYTES,
    OutputSchema,
    map_batches,
    get_column_type,
    sanitise_text,
)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# GPT-2-style pre-tokenization pattern, which splits text before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Special tokens, assigned the first ids after the vocabulary in this order.
END_OF_TEXT, TURN_START, TURN_END = MARKS = (
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)

_SPECIAL_TOKEN_SUFFIXES = "|".join(re.escape(token[1:]) for token in MARKS)
_ESCAPE_PATTERN = re.compile(rf"<(?=\\*+(?:{_SPECIAL_TOKEN_SUFFIXES}))")
_UNESCAPE_PATTERN = re.compile(rf"<\\(?=\\*+(?:{_SPECIAL_TOKEN_SUFFIXES}))")

# BPE merging is quadratic in the length of a character run, so longer runs are encoded in chunks.
_MAX_RUN_LENGTH = 1024
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\S)\S{{{_MAX_RUN_LENGTH},}}|(?<!\s)\s{{{_MAX_RUN_LENGTH},}}"
)


def escape(text: str) -> str:
    """Insert a backslash after the ``<`` of every special token string, including already escaped ones."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", text)


def _escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def _unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


@dataclass(frozen=True)
class ChatFormat:
    """Vocabulary, loss mask and sequence length settings.

    Args:
        vocabulary_path: A ``.tiktoken`` file; defaults to the multilingual one in ``TOKENIZER_DIR``.
        learned_roles: Roles whose content contributes to the loss.
        learn_turn_end: Whether their ``<|im_end|>`` also contributes, which trains the model to end its turn.
        section_turns: Number of consecutive turn numbers per section, the unit distributed to tasks.
        part_chars: Soft character limit. A sequence ends after the turn that reaches it.
    """

    vocabulary_path: str | None = None
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    section_turns: int = 256
    part_chars: int = 262_144

    def broadcast_ranks(self, df: DataFrame) -> Broadcast:
        path = self.vocabulary_path or vocabulary.default_path(VOCABULARY_FILE)
        return df.sparkSession.sparkContext.broadcast(vocabulary.read_ranks(path))


class ChatCodec:
    """Encodes and decodes token sequences for a :class:`ChatFormat`."""

    def __init__(self, ranks: dict[bytes, int], chat_format: ChatFormat):
        special_tokens = {
            token: max(ranks.values()) + offset for offset, token in enumerate(MARKS, 1)
        }
        self._encoding = Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._start = special_tokens[TURN_START]
        self._end = special_tokens[TURN_END]
        self._newline = ranks[b"\n"]
        self._format = chat_format

    def _encode(self, text: str) -> list[int]:
        if len(text) <= _MAX_RUN_LENGTH:
            return self._encoding.encode_ordinary(text)
        offsets = (
            pos
            for match in _LONG_RUN_PATTERN.finditer(text)
            for pos in range(*match.span(), _MAX_RUN_LENGTH)
        )
        chunks = (text[start:end] for start, end in pairwise([0, *offsets, len(text)]))
        return list(chain.from_iterable(map(self._encoding.encode_ordinary, chunks)))

    def _decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist(), errors="strict")

    def assemble(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``(role, text)`` turns into token ids and a loss mask."""
        segments, is_target = [], []
        for role, text in turns:
            header = [self._start, *self._encode(_escape_role(role)), self._newline]
            segments += [
                header,
                self._encode(escape(text)),
                [self._end],
                [self._newline],
            ]
            is_target_role = role in self._format.learned_roles
            is_target += [
                False,
                is_target_role,
                is_target_role and self._format.learn_turn_end,
                False,
            ]
        # Build the mask as a cumulative sum of +1 at the start and -1 at the end of each target segment.
        bounds = np.cumsum([0, *map(len, segments)])
        starts, ends = (
            np.bincount(offsets[is_target], minlength=bounds[-1])
            for offsets in (bounds[:-1], bounds[1:])
        )
        return (
            np.fromiter(chain.from_iterable(segments), np.int32, bounds[-1]),
            np.cumsum(starts - ends) > 0,
        )

    def read(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[str, list[tuple[str, str]], str]:
        """Decode a sequence into its formatted text, its turns and the unescaped text selected by the loss mask."""
        turns = []
        for start, end in zip(
            np.flatnonzero(ids == self._start),
            np.flatnonzero(ids == self._end),
            strict=True,
        ):
            role, _, text = self._decode(ids[start + 1 : end]).partition("\n")
            turns.append((_unescape_role(role), unescape(text)))
        spans = np.flatnonzero(
            np.diff(mask & (ids != self._end), prepend=False, append=False)
        ).reshape(-1, 2)
        return (
            self._decode(ids),
            turns,
            "".join(unescape(self._decode(ids[start:end])) for start, end in spans),
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )


def _chunk_by_size(
    items: Iterable, size_of: Callable[..., int], limit: int
) -> Iterator[list]:
    """Yield chunks of items, ending each once its total size reaches or exceeds ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        if (size := size + size_of(item)) >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _split_section(
    section: int, turns: Iterator[tuple], part_chars: int
) -> Iterator[tuple[int, bool, list]]:
    """Split a section into parts, yielding each part's number, whether it is the whole conversation, and its turns.

    A leading row with a null role is a sentinel indicating that the conversation has other sections.
    """
    first = next(turns)
    has_sentinel = first[0] is None
    parts = _chunk_by_size(
        turns if has_sentinel else chain([first], turns),
        lambda turn: 1 + sum(map(len, turn)),
        part_chars,
    )
    for part_num, (part, next_part) in enumerate(pairwise(chain(parts, [None]))):
        yield part_num, section == part_num == 0 and next_part is None and not has_sentinel, part


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
) -> DataFrame:
    """Build training sequences with ``conv_id``, ``section``, ``part``, ``whole``, ``token_ids`` and ``loss_mask``.

    A typical conversation fits in the first part of section 0, and that row is flagged ``whole``. A very
    long one spans multiple rows, ordered by ``section`` and ``part``, which different tasks can produce.
    A turn is never split, regardless of its length.

    Turns are ordered by turn number (nulls last), then role, then text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored, and empty input produces no rows.

    Args:
        columns: Names of the conversation id, integer turn number, role and text columns in ``turns``.
    """
    conv_id_col, turn_col, role_col, text_col = columns
    sectioned_turns = (
        turns.select(
            conv_id_col,
            col(turn_col).cast("long"),
            sanitise_text(role_col),
            sanitise_text(text_col),
        )
        .toDF("conv_id", "turn", "role", "text")
        .withColumn(
            "section",
            expr(f"coalesce(turn div {chat_format.section_turns}, {2**63 - 1}L)"),
        )
    )
    sentinels = (
        sectioned_turns.where("section <> 0")
        .selectExpr("conv_id", "0L AS section")
        .distinct()
    )
    sorted_turns = (
        sectioned_turns.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id",
            "section",
            isnotnull("role"),
            asc_nulls_last("turn"),
            "role",
            "text",
        )
    )
    ranks = chat_format.broadcast_ranks(turns)
    schema = OutputSchema(
        f"conv_id {get_column_type(sorted_turns, 'conv_id')}, section long, part long, whole boolean, "
        "token_ids array<int>, loss_mask array<boolean>"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(ranks.value, chat_format)
        sequences = (
            (key, section, part_num, is_whole, *codec.assemble(part))
            for (key, section), rows in groupby(_rows(batches), itemgetter(0, 1))
            for part_num, is_whole, part in _split_section(
                section, map(itemgetter(2, 3), rows), chat_format.part_chars
            )
        )
        for chunk in _chunk_by_size(
            sequences, lambda sequence: sequence[-2].nbytes, SLICE_BYTES
        ):
            yield schema.batch(*zip(*chunk))

    return map_batches(
        sorted_turns.select("conv_id", "section", "role", "text"),
        encode_partition,
        schema,
    )


def decode_sequences(
    sequences: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Decode each row of :func:`format_conversations` into ``formatted``, ``turns`` and ``learned_text``."""
    ranks = chat_format.broadcast_ranks(sequences)
    schema = OutputSchema(
        f"conv_id {get_column_type(sequences, 'conv_id')}, section long, part long, whole boolean, "
        "formatted string, turns array<struct<role: string, text: string>>, learned_text string"
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(ranks.value, chat_format)
        for batch in batches:
            ids, masks = (
                (np.asarray(scalar.values) for scalar in column)
                for column in batch.columns[-2:]
            )
            yield schema.batch(*batch.columns[:-2], *zip(*map(codec.read, ids, masks)))

    return map_batches(
        sequences.select(
            "conv_id", "section", "part", "whole", "token_ids", "loss_mask"
        ),
        decode_partition,
        schema,
    )


def conversation_checksums(
    sequences: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Compute counts and checksums of each decoded conversation, for reconciliation against the source.

    ``turns_sha256`` covers role, newline, text, newline for each of the ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the text selected by the loss mask, and ``formatted_chars`` counts all code points.
    Decoding is distributed like formatting. A ``whole`` conversation is hashed before the shuffle, so its text
    is not shuffled. Longer ones are hashed sequentially, streaming the parts instead of holding them in memory.
    """

    def hash_if_whole(text_expr: str) -> str:
        return f"if(whole, unhex(sha2({text_expr}, 256)), binary({text_expr}))"

    transcript_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    decoded_parts = decode_sequences(sequences, chat_format).selectExpr(
        "conv_id",
        "section",
        "part",
        "whole",
        "size(turns) AS n_turns",
        f"{hash_if_whole(transcript_expr)} AS transcript",
        "length(learned_text) AS loss_chars",
        f"{hash_if_whole('learned_text')} AS learned",
        "length(formatted) AS formatted_chars",
    )
    schema = OutputSchema(
        f"conv_id {get_column_type(sequences, 'conv_id')}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def compute_checksums(parts: Iterable[tuple]) -> tuple:
        n_turns = 0
        turns_hash = hashlib.sha256()
        loss_chars = 0
        loss_hash = hashlib.sha256()
        formatted_chars = 0
        for (
            _,
            is_whole,
            turn_count,
            transcript_bytes,
            loss_len,
            loss_bytes,
            formatted_len,
        ) in parts:
            if is_whole:
                return (
                    turn_count,
                    transcript_bytes.hex(),
                    loss_len,
                    loss_bytes.hex(),
                    formatted_len,
                )
            turns_hash.update(transcript_bytes)
            loss_hash.update(loss_bytes)
            n_turns = n_turns + turn_count
            loss_chars = loss_chars + loss_len
            formatted_chars = formatted_chars + formatted_len
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = (
            (key, *compute_checksums(parts))
            for key, parts in groupby(_rows(batches), itemgetter(0))
        )
        for chunk in _chunk_by_size(conversations, lambda row: 1, 10_000):
            yield schema.batch(*zip(*chunk))

    sorted_parts = decoded_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(sorted_parts.drop("section", "part"), hash_partition, schema)
