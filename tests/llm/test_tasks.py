"""What the operators hand to their tasks."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from odograph.llm import queries
from odograph.llm.bpe import TreeCodec
from odograph.llm.tasks import rebatch_by_group
from odograph.llm.transducer import CountingTransducer
from odograph.llm.vocabulary import read_rank_file, resolve_tokenizer_path


def test_the_tokenizers_load_where_the_package_is_not_installed(tmp_path):
    vocabulary = read_rank_file(resolve_tokenizer_path(queries.ENCODING_RANKS))
    packed = cloudpickle.dumps((TreeCodec(vocabulary), CountingTransducer(vocabulary)))
    program = "import pickle, sys; sys.modules['odograph'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", program], input=packed, cwd=tmp_path, check=True
    )


def test_batches_are_cut_again_between_groups_only():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 5, 5, 5, 6]
    batches = (
        pa.record_batch({"key": keys[at : at + 2]}) for at in range(0, len(keys), 2)
    )
    parts = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", 3)]
    assert sum(parts, []) == keys and len(parts) > 2
    assert all(one[-1] != other[0] for one, other in zip(parts, parts[1:]))
