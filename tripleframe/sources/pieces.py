"""Read Turtle, TriG and RDF/XML files in chunks, producing the same rows as a whole-file read.

1. Each block of a file proposes one candidate split point: a statement end or an element start.
2. A speculative parse runs from each split point to the next. If the parser is not at a boundary
   there, e.g. inside a long string or malformed input, the parse extends to a later split point.
3. The first chunk starts at a known boundary, so chaining the parses from it visits only valid
   split points. Merging their contexts gives the prefixes, graph, line number and anonymous node
   count at the start of each chunk.
4. For XML, the speculative parse only matches tags, so a split point can be at any depth. Once each
   chunk's enclosing elements are known, another pass counts anonymous nodes and container members.

Only byte ranges and contexts are shuffled. Single-block files need no split or speculative parse.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripleframe.access import RangeReader, read_bytes, write_files
from tripleframe.errors import UnreadableFileError
from tripleframe.session import use_small_batches
from tripleframe.sources.documents import (
    ReadOptions,
    parse_batches,
    record_schema,
    turtle_settings,
)
from tripleframe.sources.elements import (
    ChunkCounts,
    find_header,
    match_tags,
    count_chunk,
)
from tripleframe.sources.parsed import DOCUMENT_START, Context, SpeculativeParse, decode
from tripleframe.sources.rdfxml import detect_markup_codec
from tripleframe.sources.turtle import parse_turtle_speculatively
from tripleframe.storage import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_folder,
)
from tripleframe.syntaxes import RDFXML, TRIG

# Most reliable first: a terminator ending a comment-free line, one before a subject, then any.
_STATEMENT_ENDS = (
    re.compile(rb"\n(?!.*# ).*[.}][ \t\r]*\n"),
    re.compile(rb"[.}]\s+(?=[<\[(]|[\w-]*:)"),
    re.compile(rb"[.}]\s"),
)
_TAG = re.compile(r"<(/?)[^!?<>][^<>]*?(/?)>")
_GUESS_BYTES = 2**18
_BATCH_BYTES = 2**22
# Don't split where the open start tags exceed this size: repeating them would outweigh the gain.
_MAX_OPEN_TAG_BYTES = 2**16

# A byte range of a file. For a speculative parse, ``in_block`` is the assumed start state, ``end``
# is null if no boundary was found, and ``context`` is the end state. For a chunk, ``context`` is
# the start state. An XML range is read after the file's header (its first ``opening`` bytes), and
# the counting pass stores its counts in ``tally``.
_RANGE_SCHEMA = pa.schema(
    dict.fromkeys(["file", "path", "syntax", "codec", "context", "tally"], pa.string())
    | dict.fromkeys(["size", "block", "start", "end", "opening"], pa.int64())
    | dict.fromkeys(["in_block", "failed"], pa.bool_())
)
_TEXT_SCHEMA = pa.schema(
    dict.fromkeys(["path", "syntax", "context"], pa.string())
    | {"content": pa.binary(), "is_last": pa.bool_()}
)


def parse_chunks(
    chunks: DataFrame, options: ReadOptions, columns: Sequence[str]
) -> DataFrame:
    """Parse whole files or file chunks into the same records as ``parse_documents``.

    Unreadable files have null content. A ``file_size`` column is passed through if present.
    """
    extra_fields = (
        [pa.field("file_size", pa.int64())] if "file_size" in chunks.columns else []
    )
    text_schema = pa.schema([*_TEXT_SCHEMA, *extra_fields])

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parse_batches(_to_text_batches(batches, text_schema), options, columns)

    buffers = _read_ranges(chunks, pa.schema([*_RANGE_SCHEMA, *extra_fields]))
    return buffers.mapInArrow(
        parse_partition, record_schema(from_arrow_schema(text_schema), columns)
    )


def decompress_large_files(files: DataFrame, chunk_bytes: int, tasks: int) -> DataFrame:
    """Replace each compressed file that spans multiple chunks with a decompressed scratch copy.

    For the remaining compressed files, ``size`` is set to the uncompressed size.
    """
    file_col = col("file")
    is_large = col("size") > chunk_bytes
    head_ranges = files.dropna(subset="codec").selectExpr(
        "*", f"{chunk_bytes + 1}L AS end"
    )
    last_buffers = _read_ranges(head_ranges.repartition(tasks)).where("ends_range")
    measured = last_buffers.withColumn(
        "size", expr("position + zeroifnull(length(content))")
    )
    compressed, (num_large,) = materialize_with_metrics(
        measured.select(*files.columns), count_if(is_large)
    )
    remaining_files = files.where("codec IS NULL").union(compressed.where(~is_large))
    if not num_large:
        return remaining_files
    # A read that fails partway also writes an empty marker file with a ".broken" suffix.
    copy_name = concat_ws(
        ".", sha2(file_col, 256), when(col("failure").isNotNull(), "broken")
    )
    buffers = _read_ranges(compressed.where(is_large).repartition(tasks))
    content = coalesce("content", lit(b"")).alias("content")
    scratch_dir = scratch_folder(files.sparkSession, "unpacked")
    copies = (
        write_files(buffers.select(copy_name.alias("name"), content), scratch_dir)
        .groupBy(substring_index(file_col, "/", -1).substr(1, 64).alias("digest"))
        .agg(
            when(~bool_or(file_col.endswith(".broken")), F.max(struct("file", "size")))
        )
        .toDF("digest", "copy")
    )
    decompressed = compressed.join(
        copies, sha2(file_col, 256) == col("digest")
    ).withColumns(
        {"file": col("copy.file"), "size": zeroifnull("copy.size"), "codec": lit(None)}
    )
    return remaining_files.union(decompressed.select(*files.columns))


def split_files(
    files: DataFrame, options: ReadOptions, chunk_bytes: int, tasks: int, has_xml: bool
) -> DataFrame:
    """Split the listed files into chunks. For a rejected file, return only the failing chunk."""
    files = _add_xml_headers(files, tasks) if has_xml else _as_ranges(files)
    # An XML file with an empty header has no second tag to split at.
    is_unsplittable = col("opening").eqNullSafe(0)
    block_index = expr(f"explode(sequence(0, (size - 1) div {chunk_bytes}))")
    pending = files.where(~is_unsplittable).withColumn("block", block_index)
    # A parse from an invalid split point may never find a boundary, so lookahead is limited to
    # ``reach`` blocks. If a parse that the chain needs hits the limit, retry with a larger one.
    reach = 2
    parses = None
    chunks = None
    num_unresolved = True
    while num_unresolved:
        parse_block = partial(
            _parse_block_speculatively, options=options, step=chunk_bytes, reach=reach
        )
        start = col("block") * chunk_bytes
        ranges = pending.withColumns(
            {"start": start, "end": start + (reach + 1) * chunk_bytes}
        )
        new_parses = _map_ranges(ranges.repartition(tasks), parse_block)
        previous = () if parses is None else (parses, chunks)
        parses = materialize(
            new_parses.union(parses.dropna(subset="end")) if previous else new_parses
        )
        chained = parses.groupBy("file").applyInArrow(
            _chain_speculative_parses, from_arrow_schema(_RANGE_SCHEMA)
        )
        chunks, (num_unresolved,) = materialize_with_metrics(
            chained, count_if(col("end").isNull())
        )
        release(*previous)
        incomplete = parses.where("end IS NULL").dropDuplicates(["file", "block"])
        pending = incomplete.join(chunks.where("end IS NULL"), "file", "left_semi")
        reach = 4 * reach
    release(parses)
    return (_add_xml_counters(chunks, tasks) if has_xml else chunks).unionByName(
        files.where(is_unsplittable)
    )


def _add_xml_counters(chunks: DataFrame, tasks: int) -> DataFrame:
    """Add starting counters to the XML chunks, materialize the result and release the input."""
    is_split_xml = (col("syntax") == RDFXML) & expr("end - start < size")
    counted = _map_ranges(
        chunks.where(is_split_xml).repartition(tasks), _count_xml_chunk
    )
    numbered = counted.groupBy("file").applyInArrow(
        _accumulate_counts, from_arrow_schema(_RANGE_SCHEMA)
    )
    materialized = materialize(numbered.union(chunks.where(~is_split_xml)))
    release(chunks)
    return materialized


def _add_xml_headers(files: DataFrame, tasks: int) -> DataFrame:
    """Set ``opening`` to each XML file's header length, reading more bytes until it is known."""
    needs_header = (col("syntax") == RDFXML) & col("opening").isNull()
    files = _as_ranges(files)
    scan_bytes = _GUESS_BYTES
    num_pending = True
    while num_pending:
        head_ranges = files.where(needs_header).withColumn(
            "end", lit(scan_bytes).cast("long")
        )
        scanned = _map_ranges(head_ranges.repartition(tasks), _measure_header)
        combined = scanned.union(files.where(~needs_header))
        previous, (files, (num_pending,)) = files, materialize_with_metrics(
            combined, count_if(needs_header)
        )
        release(previous)
        scan_bytes *= 16
    return files


def _measure_header(source: RangeReader, _: bytes) -> Iterator[dict]:
    header, is_resolved = b"", True
    with suppress(UnreadableFileError):
        header = find_header(source)
        is_resolved = (
            header or source.read(1) or source.row["end"] >= source.row["size"]
        )
    yield source.row | {"opening": len(header) if is_resolved else None, "end": None}


class _BlockBuffer:
    """A lazily filled buffer over a file, starting at a block offset."""

    def __init__(self, source: RangeReader, opening: bytes):
        self._source = source
        self._opening = opening
        self._bytes = bytearray()
        self._syntax = source.row["syntax"]
        self.size = source.row["size"]

    def text(self, start: int, end: int) -> bytes:
        if self._syntax == RDFXML:
            return self._between(max(start, len(self._opening)), end)
        return self._opening * (start > 0) + self._between(start, end)

    def cut(self, block: int, step: int) -> int | None:
        """Return the block's candidate split point, or ``None`` if it has none."""
        start = block * step
        if not 0 < start < self.size:
            return min(start, self.size)
        for length in (min(step, _GUESS_BYTES), step):
            if (
                offset := self._guess(self._between(start, start + length))
            ) is not None:
                return start + offset if start + offset >= len(self._opening) else None
        return None

    def _between(self, start: int, end: int) -> bytes:
        base_offset = self._source.row["start"]
        while base_offset + len(self._bytes) < end and (
            data := self._source.read(_GUESS_BYTES)
        ):
            self._bytes += data
        return bytes(self._bytes[start - base_offset : end - base_offset])

    def _guess(self, text: bytes) -> int | None:
        if self._syntax != RDFXML:
            return next(
                (
                    match.end()
                    for pattern in _STATEMENT_ENDS
                    if (match := pattern.search(text))
                ),
                None,
            )
        # Split at the least deeply nested start tag.
        codec = detect_markup_codec(self._opening)
        tags = list(_TAG.finditer(markup := text.decode(codec, "replace")))
        depths = accumulate((-1 if tag[1] else not tag[2] for tag in tags), initial=0)
        candidates = [
            (depth, tag.start()) for depth, tag in zip(depths, tags) if not tag[1]
        ]
        return len(markup[: min(candidates)[1]].encode(codec)) if candidates else None


def _parse_block_speculatively(
    source: RangeReader, opening: bytes, options: ReadOptions, step: int, reach: int
) -> Iterator[dict]:
    """Parse from a block's split point. For TriG, try both outside and inside a graph block."""
    row = source.row
    buffer = _BlockBuffer(source, opening)

    def try_parse(text: bytes, in_block: bool, is_last: bool) -> SpeculativeParse:
        if row["syntax"] == RDFXML:
            return match_tags(text, detect_markup_codec(opening))
        settings = turtle_settings(row["syntax"], options)
        return parse_turtle_speculatively(
            decode(text), Context(in_block=in_block), is_last, **settings
        )

    def parse_to_boundary(in_block: bool) -> tuple[dict, bool]:
        last_distance = 0
        for distance in range(1, reach + 1):
            if distance >= 2 * last_distance and (
                end := buffer.cut(row["block"] + distance, step)
            ):
                result = try_parse(
                    buffer.text(start, end), in_block, end == buffer.size
                )
                if result.settled or end == buffer.size:
                    fields = {"end": end, "context": json.dumps(result.leaves)}
                    return fields | {"failed": result.failed}, result.depends_on_block
                last_distance = distance
        return {"end": None}, True

    try:
        if (start := buffer.cut(row["block"], step)) is not None:
            fields, depends_on_block = parse_to_boundary(in_block=False)
            yield row | fields | {"start": start, "in_block": False}
            if start and row["syntax"] == TRIG:
                fields = (
                    parse_to_boundary(in_block=True)[0] if depends_on_block else fields
                )
                yield row | fields | {"start": start, "in_block": True}
    except UnreadableFileError:
        yield row | {"start": 0, "end": row["size"], "in_block": False, "failed": True}


def _chain_speculative_parses(trials: pa.Table) -> pa.Table:
    """Chain one file's speculative parses into chunks. The input is about 100 small rows per GB."""
    parses_by_start = {
        (row["start"], row["in_block"]): row for row in trials.to_pylist()
    }
    chunks, position, context = [], 0, DOCUMENT_START
    while position < trials["size"][0].as_py():
        parse = parses_by_start[position, context.in_block]
        if parse["end"] is None or parse["failed"]:
            return pa.Table.from_pylist(
                [parse | {"context": json.dumps(context)}], _RANGE_SCHEMA
            )
        if sum(map(len, context.tags)) <= _MAX_OPEN_TAG_BYTES:
            chunks.append(parse | {"context": json.dumps(context)})
        chunks[-1]["end"] = position = parse["end"]
        context = context.then(Context(*json.loads(parse["context"])))
    return pa.Table.from_pylist(chunks, _RANGE_SCHEMA)


def _count_xml_chunk(source: RangeReader, opening: bytes) -> Iterator[dict]:
    row, counts = source.row, None
    depth = len(_get_start_context(row).tags) + (row["start"] > 0)
    with suppress(UnreadableFileError):
        counts = count_chunk(
            _as_document(source, opening), depth, row["end"] == row["size"]
        )
    yield row | {"tally": json.dumps(counts), "failed": counts is None}


def _accumulate_counts(counted: pa.Table) -> pa.Table:
    """Compute the starting counters for each chunk of one XML file.

    Chunks spanned by the same literal are merged, because a literal is a single term.
    """
    rows = counted.sort_by("start").to_pylist()
    chunk_counts = [
        ChunkCounts(*json.loads(row["tally"])) for row in rows if not row["failed"]
    ]
    # Malformed XML anywhere in the file takes precedence over RDF grammar errors.
    rejected = [row for row in rows if row["failed"]]
    if rejected := rejected or [
        row for row, counts in zip(rows, chunk_counts) if not counts.is_rdf
    ]:
        return pa.Table.from_pylist(rejected[:1], _RANGE_SCHEMA)
    context = Context(is_utf8=all(counts.is_utf8 for counts in chunk_counts))
    chunks, in_literal = [], False
    for row, counts in zip(rows, chunk_counts):
        if not in_literal:
            chunks.append(
                row
                | {
                    "context": json.dumps(
                        context._replace(tags=_get_start_context(row).tags)
                    )
                }
            )
        chunks[-1]["end"], in_literal = row["end"], counts.ends_in_literal
        counters = counts.counters_after(context)
        context = context._replace(
            anonymous=context.anonymous + counts.anonymous, counters=counters
        )
    return pa.Table.from_pylist(chunks, _RANGE_SCHEMA)


def _get_start_context(chunk: dict) -> Context:
    return Context(*json.loads(chunk["context"]))


def _to_text_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for source, opening in _iter_range_readers(batches):
        row, content = source.row, None
        with suppress(UnreadableFileError):
            content = _as_document(source, opening)
        metadata = {
            "is_last": row["end"] in (None, row["size"]),
            "context": row["context"] or "[]",
        }
        records.append(row | metadata | {"content": content})
        if (buffered_bytes := buffered_bytes + len(content or b"")) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, schema)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _as_document(source: RangeReader, opening: bytes) -> bytes:
    """Read a chunk, prepending the header and open tags it needs to parse as a document start."""
    if not source.row["start"]:
        return source.read()
    open_tags = "".join(_get_start_context(source.row).tags)
    return opening + open_tags.encode(detect_markup_codec(opening)) + source.read()


def _as_ranges(files: DataFrame, schema: pa.Schema = _RANGE_SCHEMA) -> DataFrame:
    """Conform to the range schema, adding missing columns. The default range is the whole file."""
    return files.to(from_arrow_schema(schema)).fillna(0, "start")


def _read_ranges(ranges: DataFrame, schema: pa.Schema = _RANGE_SCHEMA) -> DataFrame:
    """Read each range as byte buffers, preceded by those of the file's header if it has one."""
    use_small_batches(ranges.sparkSession)
    body_range = "struct(false AS is_opening, start, end)"
    header_range = "struct(true AS is_opening, 0L AS start, opening AS end)"
    ranges_expr = f"inline(if(opening > 0, array({header_range}, {body_range}), array({body_range})))"
    return read_bytes(
        _as_ranges(ranges, schema).selectExpr("* EXCEPT (start, end)", ranges_expr)
    )


def _iter_range_readers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[RangeReader, bytes]]:
    """Yield a reader per range from ``_read_ranges``, with the bytes to prepend after a split."""
    readers = RangeReader.all_in(batches)
    for reader in readers:
        opening = b" "
        if reader.row["is_opening"]:
            with suppress(UnreadableFileError):
                opening = reader.read()
            reader = next(readers)
        yield reader, opening


def _map_ranges(
    ranges: DataFrame, func: Callable[[RangeReader, bytes], Iterable[dict]]
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source, opening in _iter_range_readers(batches):
            yield pa.RecordBatch.from_pylist(list(func(source, opening)), _RANGE_SCHEMA)

    return _read_ranges(ranges).mapInArrow(
        map_partition, from_arrow_schema(_RANGE_SCHEMA)
    )
