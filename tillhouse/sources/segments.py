"""The two executor-side stages of ``write_line_files``. Both are safe to retry."""

import itertools
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

SEGMENT_SCHEMA = "file_path string, first_line_no long, segment string"

_COPY_BUFFER_BYTES = 8 * 1024 * 1024


def write_segments(
    staging_uri: str, lines: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream this task's sorted lines into one new segment per file and yield segment metadata."""
    filesystem, staging_dir = _resolve_filesystem(staging_uri)
    for file_path, runs in itertools.groupby(_split_batches_by_file(lines), _file_path):
        first_run = next(runs)
        segment_path = f"{staging_dir}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(segment_path) as output:
            for run in itertools.chain([first_run], runs):
                output.write(b"".join(run["content"].to_numpy(zero_copy_only=False)))
        yield pa.record_batch(
            {
                "file_path": [file_path],
                "first_line_no": [first_run["line_no"][0].as_py()],
                "segment": [segment_path],
            }
        )


def assemble_files(
    folder_uri: str, segments: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's pre-sorted segments and move the result to its target path."""
    filesystem, folder = _resolve_filesystem(folder_uri)
    rows = itertools.chain.from_iterable(batch.to_pylist() for batch in segments)
    for file_path, parts in itertools.groupby(rows, itemgetter("file_path")):
        staged_path = _concat_segments(filesystem, [part["segment"] for part in parts])
        target_path = f"{folder}/{file_path}"
        already_moved = not _exists(filesystem, staged_path) and _exists(
            filesystem, target_path
        )
        if not already_moved:
            filesystem.create_dir(posixpath.dirname(target_path))
            filesystem.move(staged_path, target_path)
        yield pa.record_batch({"file_path": [file_path]})


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _exists(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).is_file


def _file_path(run: pa.RecordBatch) -> str:
    return run["file_path"][0].as_py()


def _split_batches_by_file(lines: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in lines:
        run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        for start, end in itertools.pairwise([0, *run_ends]):
            yield batch[start:end]


def _concat_segments(filesystem: fs.FileSystem, parts: list[str]) -> str:
    if len(parts) == 1:
        return parts[0]
    output_path = f"{posixpath.dirname(parts[0])}/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(output_path) as output:
        for part in parts:
            with filesystem.open_input_stream(part) as source:
                shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)
    return output_path
