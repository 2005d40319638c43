"""The operators on workers that cannot import this library."""

import os
import subprocess
import sys
import textwrap

import wharf


def test_workers_need_no_copy_of_the_library(tmp_path):
    program = textwrap.dedent("""
        import sys
        sys.path.insert(0, sys.argv[1])
        from wharf.llm import fill_middle, packing, sentence_pieces, simhash, word_tokens
        from wharf.session import local_session

        spark = local_session(cores=2, shuffle_partitions=2)
        docs = spark.createDataFrame([(1, "some words here"), (2, "some words here")], "doc_id long, text string")
        assert simhash.simhash_groups(docs).where("component_id = 1").count() == 2
        assert sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs)).where("text = 'some words here'").count() == 2
        assert word_tokens.encode_texts(docs).where("n_tokens = 3").count() == 2
        assert packing.packed_documents(docs).count() == 2
        assert fill_middle.check_restoration(fill_middle.fill_in_middle(docs)).count() == 2
        """)
    script = tmp_path / "elsewhere.py"
    script.write_text(program)
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    library = os.path.dirname(os.path.dirname(os.path.abspath(wharf.__file__ or wharf.__path__[0] + "/_")))
    done = subprocess.run([sys.executable, str(script), library], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
