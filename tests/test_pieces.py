"""Tests that reading large documents in chunks returns the same rows as a whole-file read.

All malformed files are synthetic.
"""

import gzip
import random

import pytest
from pyspark import SparkContext

from tests.support import row_multiset, track_spark_jobs, write_files
from tripleframe import read_triples
from tripleframe.loading.folders import load_crawl
from tripleframe.model import TERM_COLUMNS
from tripleframe.sources.documents import EXPAND_PREFIX_OPTIONS, ReadOptions
from tripleframe.sources.files import RdfFiles
from tripleframe.vocabulary import RDF

PIECE_BYTES = 300


def turtle_block(n: int) -> str:
    literal = '"""a sentence .\np:x p:y p:z .\n}\n"""' if n % 5 == 0 else n
    return f"p:s{n} p:a [ p:b ( 1 [] ) ] ; # a remark .\n    p:c {literal} .\n"


def trig_block(n: int) -> str:
    label = ["p:g", "GRAPH []", "", "_:b1", "<p:g>"][n % 5]
    return f"@prefix p: <x:{n}/> .\n{label} {{\n{''.join(map(turtle_block, range(n, n + 9)))}}}\n"


def xml_block(n: int) -> str:
    note_content = "<![CDATA[\n</v:Boat>\n]]>" if n % 5 == 0 else n
    nested = '<v:crew>\n<v:Person v:name="é"/>\n</v:crew>\n' * (n % 3 == 0)
    note = f'<v:note rdf:ID="n{n}">{note_content}</v:note>\n'
    return f'<v:Boat rdf:about="&v;{n}">\n{nested}{note}</v:Boat>\n'


def random_xml_node(rng: random.Random, depth: int) -> str:
    """Generate an RDF/XML node element with a random mix of nested constructs."""

    def random_elements(make_element, limit: int = 5) -> str:
        return "\n".join(
            make_element() for _ in range(rng.randrange(limit) if depth else 0)
        )

    def random_child() -> str:
        return random_xml_node(rng, depth - 1)

    def random_property() -> str:
        tag = rng.choice(["rdf:li", "rdf:li", "v:p"])
        make_body = rng.choice(
            [
                lambda: f">{random_child()}",
                lambda: f' rdf:parseType="Collection">{random_elements(random_child)}',
                lambda: f' rdf:parseType="Resource">{random_elements(lambda: f"<rdf:li>{random_child()}</rdf:li>")}',
                lambda: f' rdf:parseType="Literal">{"<v:b>é <v:i/></v:b>" * rng.randrange(40)}',
                lambda: f"><![CDATA[{'<v:a>' * 30}]]><!-- </v:p><v:a> --><?go <v:a>?>",
                lambda: ' v:note="a/>b">',
            ]
        )
        reification_attr = rng.choice(["", f' rdf:ID="r{rng.randrange(10**6)}"'])
        return f"<{tag}{reification_attr}{make_body()}</{tag}>"

    subject_attr = rng.choice(["", "", 'rdf:about="a"', 'rdf:nodeID="genid2"'])
    scope_attr = rng.choice(
        ["", "xml:lang='de'", f'xml:base="{depth}/"', f'xmlns:v="y:{depth}"']
    )
    return f"<rdf:Seq {subject_attr} {scope_attr}>{random_elements(random_property)}</rdf:Seq>"


def xml_file(body: str, root: str = "rdf:RDF") -> str:
    return (
        f'<{root} xmlns:rdf="{RDF}" xmlns:v="x:" xml:base="http://h/">{body}</{root}>'
    )


FILES = {
    "a.ttl": "".join(
        f"@prefix p: <x:{n}/> .\n" * (n % 20 == 3) + turtle_block(n) for n in range(90)
    ),
    "a.trig": "".join(map(trig_block, range(12))),
    "a.rdf": '<!DOCTYPE r [<!ENTITY v "x:">]>\n'
    f'<rdf:RDF xmlns:rdf="{RDF}" xmlns:v="x:" xml:lang="en" xml:base="http://h/">\n'
    f"{''.join(map(xml_block, range(60)))}</rdf:RDF>\n",
}


def outcome(spark, input_dir: str, options: ReadOptions, chunk_bytes: int) -> tuple:
    """Read a directory and return its statements, parse errors and chunk count per file."""
    files = RdfFiles.matching(spark, input_dir, relative_to=input_dir, decompress=True)
    records = files.records(options, piece_bytes=chunk_bytes).collect()
    statements = row_multiset(
        (r.path, *(r[c] for c in TERM_COLUMNS)) for r in records if r.is_statement
    )
    errors = row_multiset((r.path, r.error, r.error_line) for r in records if r.error)
    return (
        statements,
        errors,
        row_multiset((r.path,) for r in records if not r.is_statement),
    )


def test_chunked_read_matches_whole_file_read(spark, tmp_path):
    latin1_xml = '<?xml version="1.0" encoding="ISO-8859-1"?>' + FILES["a.rdf"].replace(
        "é", "Ã©", 5
    )
    files = FILES | {
        "b.trig.gz": gzip.compress(FILES["a.trig"].encode()),
        "little-endian.rdf": FILES["a.rdf"].encode("utf-16"),
        "big-endian.rdf": ("\ufeff" + FILES["a.rdf"]).encode("utf-16-be"),
        "latin.rdf": latin1_xml.encode("latin-1"),
        "one line.rdf": FILES["a.rdf"].replace("\n", ""),
        "one line.ttl": "\ufeff" + '[] <p> "a . b" . ' * 400 + "# <a> <b> <c> . " * 50,
        "long.ttl": FILES["a.ttl"]
        + '<s> <p> """'
        + "<a> <b> [] .\n" * 500
        + '""" .\n[] <p> 1 .',
    }
    input_dir = write_files(tmp_path, files)
    statements, errors, chunk_counts = outcome(
        spark, input_dir, EXPAND_PREFIX_OPTIONS, PIECE_BYTES
    )
    assert not errors and min(chunk_counts.values()) > 5
    assert statements == outcome(spark, input_dir, EXPAND_PREFIX_OPTIONS, 2**20)[0]


@pytest.mark.parametrize(
    "options", [EXPAND_PREFIX_OPTIONS, ReadOptions(False, True, recover=True)]
)
def test_chunked_read_matches_whole_file_read_for_malformed_files(
    spark, tmp_path, options
):
    rng = random.Random(0)
    files = {
        "lost label.trig": "<open {\n" + "<s> <p> 1 .\n" * 200 + "}\n" + FILES["a.trig"]
    }
    for variant in range(40):
        for name, text in FILES.items():
            content = bytearray(text.encode())
            for _ in range(1 + variant % 3):
                delimiter_offsets = [
                    offset
                    for offset, byte in enumerate(content)
                    if byte in b'.;"<>[](){}/'
                ]
                offset = rng.choice(delimiter_offsets)
                content[offset : offset + 1] = rng.choice([b"", b"", b"\xff"])
            files[f"{variant}{name}"] = bytes(content)
    input_dir = write_files(tmp_path, files)
    unchunked, chunked = (
        outcome(spark, input_dir, options, size)[:2] for size in (2**20, PIECE_BYTES)
    )
    assert unchunked == chunked


def test_splits_file_that_would_leave_cores_idle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    text = f'[] <p> "{"x" * 1000}" .\n' * 5000
    input_dir = write_files(
        tmp_path, {"large.ttl": text, "small.ttl": text[: len(text) // 4]}
    )
    statements, errors, chunk_counts = outcome(
        spark, input_dir, EXPAND_PREFIX_OPTIONS, 2**30
    )
    assert len(statements) == statements.total() == 6250 and not errors
    assert chunk_counts == {("large.ttl",): 5, ("small.ttl",): 1}


def test_small_files_add_no_tasks_when_splitting_large_files(
    spark, tmp_path, monkeypatch
):
    # With a target size this small, each file gets its own task.
    monkeypatch.setattr("tripleframe.sources.files.PIECE_BYTES", 2**14)
    tracker = spark.sparkContext.statusTracker()

    def count_tasks_and_statements(input_dir: str) -> tuple[int, int]:
        files = RdfFiles.matching(spark, input_dir)
        with track_spark_jobs(spark) as jobs:
            records_df = files.records(EXPAND_PREFIX_OPTIONS, piece_bytes=4000)
        stage_ids = {
            stage_id for job in jobs for stage_id in tracker.getJobInfo(job).stageIds
        }
        max_stage_tasks = max(
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        )
        return max_stage_tasks, records_df.filter("is_statement").count()

    large_files = {
        "large.ttl": "<s> <p> 1 .\n" * 400,
        "large.rdf": xml_file("<v:A/>" * 800),
    }
    small_files = {f"{n}.ttl": "<s> <p> 1 ." for n in range(30)}
    num_tasks, num_statements = count_tasks_and_statements(
        write_files(tmp_path / "alone", large_files)
    )
    assert num_statements == 1200
    assert count_tasks_and_statements(
        write_files(tmp_path / "mixed", large_files | small_files)
    ) == (num_tasks, 1230)


def test_error_in_chunk_reports_file_line_number(spark, tmp_path):
    valid_line = "<s> <p> 1 .\n"
    input_dir = write_files(
        tmp_path, {"a.ttl": valid_line * 400 + "?? .\n" + valid_line * 99}
    )
    with pytest.raises(Exception, match="Invalid syntax in .* at line 401"):
        read_triples(spark, input_dir, piece_bytes=PIECE_BYTES).count()
    assert (
        read_triples(
            spark, input_dir, piece_bytes=PIECE_BYTES, strict_parsing=False
        ).count()
        == 499
    )


def test_one_malformed_chunk_quarantines_whole_file(spark, tmp_path):
    lines = "<s> <p> 1 .\n" * 400
    files = {
        "good.ttl": lines,
        "open.trig": "<g> {\n" + lines,
        "cut.rdf": FILES["a.rdf"][:-12],
    }
    input_dir = write_files(tmp_path / "in", files)
    result = load_crawl(
        spark, input_dir, "*", f"{tmp_path}/table", piece_bytes=PIECE_BYTES
    )
    assert row_multiset(result.statements.select("source")) == {("good.ttl",): 400}
    assert row_multiset(result.quarantine) == row_multiset(
        [("open.trig", "Invalid syntax", 402), ("cut.rdf", "XML parsing error", None)]
    )


def test_large_container_is_split_across_chunks(spark, tmp_path):
    members = "".join(f"<rdf:li>{n}</rdf:li>" for n in range(1, 1001))
    files = {
        "a.rdf": xml_file(f"<rdf:Seq>{members}</rdf:Seq>"),
        "b.rdf": xml_file(members, "v:A"),
    }
    statements, errors, chunk_counts = outcome(
        spark, write_files(tmp_path, files), EXPAND_PREFIX_OPTIONS, 1000
    )
    assert not errors and min(chunk_counts.values()) >= 20
    assert row_multiset(
        row[:5] for row in statements.elements() if row[3] != f"{RDF}type"
    ) == row_multiset(
        (name, None, "genid1", f"{RDF}_{n}", str(n))
        for name in files
        for n in range(1, 1001)
    )


def test_chunked_read_matches_whole_file_read_at_any_nesting_depth(spark, tmp_path):
    rng = random.Random(1)
    node_groups = (
        "".join(random_xml_node(rng, 3) for _ in range(6)) for _ in range(12)
    )
    collections = [
        f'<v:p rdf:parseType="Collection">{nodes}</v:p>' for nodes in node_groups
    ]
    files = {
        f"{n}.rdf": xml_file(f"<v:A>{body}</v:A>") for n, body in enumerate(collections)
    }
    files["wide.rdf"] = files["0.rdf"].encode("utf-16")
    files["late root.rdf"] = (
        f'<!DOCTYPE r [<!ENTITY e "{"<v:A/>" * 200}">]>' + files["1.rdf"]
    )
    opening_tags = f'<v:A v:note="{"x" * 400}"><v:p>'
    files["deep.rdf"] = xml_file(
        opening_tags * 200 + "<v:A/>" + "</v:p><rdf:li/></v:A>" * 200
    )
    input_dir = write_files(tmp_path, files)
    statements, errors, chunk_counts = outcome(
        spark, input_dir, EXPAND_PREFIX_OPTIONS, PIECE_BYTES + 1
    )
    assert not errors and min(chunk_counts.values()) > 5
    assert statements == outcome(spark, input_dir, EXPAND_PREFIX_OPTIONS, 2**20)[0]


def test_detects_errors_spanning_chunk_boundaries(spark, tmp_path):
    padding = " " * 2 * PIECE_BYTES
    bodies = {
        "two nodes": f"<v:A><v:p><v:B/>{padding}<v:B/></v:p></v:A>",
        "text and node": f"<v:A><v:p>text{padding}<v:B/></v:p></v:A>",
        "wrong end": f"<v:A>{padding}<v:p/></v:B>",
        "cut tag": f'<v:A><v:p v:q="{padding}<v:p/></v:A>',
    }
    files = {f"{name}.rdf": xml_file(body) for name, body in bodies.items()}
    files["two roots.rdf"] = xml_file("<v:A/>") + padding + "<v:A/></rdf:RDF>"
    input_dir = write_files(tmp_path, files)
    unchunked, chunked = (
        outcome(spark, input_dir, EXPAND_PREFIX_OPTIONS, size)[:2]
        for size in (2**20, PIECE_BYTES)
    )
    assert unchunked == chunked and len(chunked[1]) == len(files)
