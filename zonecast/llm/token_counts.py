"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. A leaf covers a span of complete pre-tokens, and every node stores
the character and token counts of its subtree. Edits locate their leaves by character offset. Only
those leaves are re-encoded, with enough context to keep their outer edges on pre-token boundaries,
and their ancestors' counts are updated. Trees are a plain binary column, stored with the text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from zonecast.llm.batches import (
    enumerate_segments,
    pack_binary,
    make_text_udf,
    text_or_empty,
    unpack_binary,
)
from zonecast.llm.word_cache import WordCache, load_encoder_factory, find_word_offsets

_LEAF_WORDS = 32
# An edit may merge up to this many new leaves into one slot. Beyond that, the tree is rebuilt.
_MAX_CROWDING = 4
# Characters of lookahead needed to determine a pre-token boundary.
_BOUNDARY_CHARS = 2
_CHARS, _TOKENS = range(2)

Edit = tuple[int, int, str]
_EDITS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "replacement": pa.string()})
)
_COUNT_COLUMNS = ("n_tokens", "n_edits", "n_tokens_edited", "n_reencoded_chars")


class SegmentTree:
    """Character and token counts in heap layout: the root is node 1 and the leaves come last."""

    def __init__(self, serialized: bytes):
        self._nodes = np.frombuffer(serialized, "<u4").reshape(-1, 2).copy()

    @staticmethod
    def build(leaves: np.ndarray) -> np.ndarray:
        """Build the node array, padding with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), "<u4")
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            level = nodes[width : 2 * width]
            nodes[width // 2 : width] = level[::2] + level[1::2]
            width //= 2
        return nodes

    @property
    def n_tokens(self) -> int:
        """The document's total token count."""
        return int(self._nodes[1, _TOKENS])

    def __bytes__(self) -> bytes:
        return self._nodes.tobytes()

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index and character range of the leaf at, or nearest to, `position`."""
        char_counts = self._nodes[:, _CHARS]
        width = len(self._nodes) // 2
        position = max(min(position, int(char_counts[1]) - 1), 0)
        node = 1
        start = 0
        while node < width:
            node *= 2
            if position >= start + int(char_counts[node]):
                node, start = node + 1, start + int(char_counts[node])
        return node - width, start, start + int(char_counts[node])

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves `first` to `last`, inclusive. Earlier leaves keep their indices."""
        nodes, n_slots = self._nodes, last - first + 1
        low = len(nodes) // 2 + first
        high = len(nodes) // 2 + last
        if len(leaves) > _MAX_CROWDING * n_slots:
            spliced = np.concatenate(
                [nodes[len(nodes) // 2 : low], leaves, nodes[high + 1 :]]
            )
            self._nodes = self.build(
                spliced[: np.flatnonzero(spliced[:, _CHARS])[-1] + 1]
            )
            return
        nodes[low : high + 1] = 0
        np.add.at(
            nodes, low + np.arange(len(leaves)) * n_slots // max(len(leaves), 1), leaves
        )
        while low > 1:
            low, high = low // 2, high // 2
            children = nodes[2 * low : 2 * high + 2]
            nodes[low : high + 1] = children[::2] + children[1::2]


def _build_leaves(texts: pa.Array, encoder: WordCache) -> list[np.ndarray]:
    """Return each text's leaves as rows of (character count, token count)."""
    data, text_offsets = unpack_binary(texts)
    boundaries = find_word_offsets(data, text_offsets)
    _, word_indices = enumerate_segments(
        np.diff(np.searchsorted(boundaries, text_offsets))
    )
    boundaries = np.append(boundaries[:-1][word_indices % _LEAF_WORDS == 0], len(data))
    leaf_texts = pack_binary(data, boundaries).cast(pa.string())
    sizes = (
        pc.utf8_length(leaf_texts),
        pc.list_value_length(encoder.encode(leaf_texts)),
    )
    leaves = np.column_stack(sizes).astype("<u4")
    return np.split(leaves, np.searchsorted(boundaries, text_offsets[1:]))[:-1]


@dataclass
class _EditRegion:
    """A range of adjacent leaves, with its character span and the edits inside it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


def _normalize_edits(edits: list[dict | None] | None, n_chars: int) -> Iterator[Edit]:
    valid = (
        edit
        for edit in edits or ()
        if edit and None not in (edit["start"], edit["end"])
    )
    cursor = 0
    for start, end, text in sorted(
        (e["start"], e["end"], e["replacement"] or "") for e in valid
    ):
        start = min(max(start, cursor), n_chars)
        cursor = min(max(end, start), n_chars)
        yield start, cursor, text


def _group_edits_by_region(tree: SegmentTree, edits: list[Edit]) -> list[_EditRegion]:
    regions = []
    for edit in edits:
        first, start, _ = tree.leaf_at(edit[0] - _BOUNDARY_CHARS)
        last, _, end = tree.leaf_at(edit[1])
        if regions and first <= regions[-1].last:
            regions[-1].last, regions[-1].end = last, end
            regions[-1].edits.append(edit)
        else:
            regions.append(_EditRegion(first, last, start, end, [edit]))
    return regions


def _apply_edits_to_range(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def index_batch(texts: pa.Array, encoder: WordCache) -> pa.StructArray:
    """Return the serialized `tree` and `n_tokens` for each text."""
    trees = [SegmentTree.build(leaves) for leaves in _build_leaves(texts, encoder)]
    return pa.array(
        {"tree": tree.tobytes(), "n_tokens": int(tree[1, _TOKENS])} for tree in trees
    )


def edit_batch(rows: pa.StructArray, encoder: WordCache) -> pa.StructArray:
    """Apply each row's `edits`, returning `text`, `tree`, `n_tokens` and `n_reencoded_chars`."""
    docs, updates = [], []
    for row in rows.to_pylist():
        text, tree = row["text"], SegmentTree(row["tree"])
        edits = list(_normalize_edits(row["edits"], len(text)))
        # Process right to left, so a growing region does not shift the remaining leaf indices.
        regions = _group_edits_by_region(tree, edits)[::-1]
        parts = [
            _apply_edits_to_range(text, region.start, region.end, region.edits)
            for region in regions
        ]
        updates += [(tree, region, part) for region, part in zip(regions, parts)]
        docs.append(
            (
                _apply_edits_to_range(text, 0, len(text), edits),
                tree,
                sum(map(len, parts)),
            )
        )
    new_leaves = _build_leaves(
        pa.array([part for *_, part in updates], pa.string()), encoder
    )
    for (tree, region, _), leaves in zip(updates, new_leaves):
        tree.replace(region.first, region.last, leaves)
    return pa.array(
        {
            "text": text,
            "tree": bytes(tree),
            "n_tokens": tree.n_tokens,
            "n_reencoded_chars": n_chars,
        }
        for text, tree, n_chars in docs
    )


def _with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add struct fields as columns, temporarily storing the struct under the first field name."""
    with_struct = df.withColumn(field_names[0], struct_col)
    return with_struct.withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )


def index_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `tree` and `n_tokens` columns for the full text. Null or empty text has zero tokens."""
    encoder_factory = load_encoder_factory(tokenizer_file)

    def make_batch_fn():
        encoder = encoder_factory()
        return lambda texts: index_batch(texts, encoder)

    index = make_text_udf(make_batch_fn, "tree binary, n_tokens bigint")(
        text_or_empty()
    )
    return _with_struct_fields(docs, index, "tree", "n_tokens")


def apply_edits(
    indexed_docs: DataFrame, edits: Column, tokenizer_file: str
) -> DataFrame:
    """Edit the `text` of indexed documents, update `tree` and `n_tokens`, add `n_reencoded_chars`.

    `edits` is an array of (`start`, `end`, `replacement`) structs, using character offsets into the
    current text, end exclusive. Edits are clamped to the text and to the end of the previous edit.
    A null replacement deletes the range. A null array, edit or offset is a no-op, but null text
    becomes an empty string.
    """
    encoder_factory = load_encoder_factory(tokenizer_file)

    def make_batch_fn():
        encoder = encoder_factory()
        return lambda rows: edit_batch(rows, encoder)

    return_type = "text string, tree binary, n_tokens bigint, n_reencoded_chars bigint"
    inputs = struct(text_or_empty(), "tree", edits.alias("edits"))
    edited = make_text_udf(make_batch_fn, return_type)(inputs)
    return _with_struct_fields(
        indexed_docs, edited, "tree", "text", "n_tokens", "n_reencoded_chars"
    )


def count_tokens_with_edits(
    docs: DataFrame,
    get_edits: Callable[[pa.Array], list[list[Edit]]],
    tokenizer_file: str,
) -> DataFrame:
    """Count tokens before and after the cleaning edits returned by `get_edits`.

    Returns each `doc_id` with `n_tokens`, `n_edits`, `n_tokens_edited` and `n_reencoded_chars`.
    Combines `index_tokens` and `apply_edits` in one UDF, so each task loads only one tokenizer.
    """
    encoder_factory = load_encoder_factory(tokenizer_file)

    def make_batch_fn():
        encoder = encoder_factory()

        def count_batch(texts: pa.Array) -> pa.Array:
            index = index_batch(texts, encoder)
            edits = pa.array(get_edits(texts), _EDITS_ARROW_TYPE)
            inputs = pa.record_batch(
                {"text": texts, "tree": index.field("tree"), "edits": edits}
            )
            edited = edit_batch(inputs.to_struct_array(), encoder)
            before = [
                index.field("n_tokens"),
                pc.list_value_length(edits).cast(pa.int64()),
            ]
            after = [edited.field("n_tokens"), edited.field("n_reencoded_chars")]
            return pa.StructArray.from_arrays([*before, *after], _COUNT_COLUMNS)

        return count_batch

    count_udf = make_text_udf(
        make_batch_fn, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    )
    counts = docs.select("doc_id", count_udf(text_or_empty()).alias("counts"))
    return counts.select("doc_id", "counts.*")
