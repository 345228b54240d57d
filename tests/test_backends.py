"""Models loaded by a worker belong to the backend that asked for them."""

from tessera.backends import CallableBackend


def test_backends_of_one_name_do_not_share_a_model():
    one, two = (CallableBackend(lambda p, _, answer=answer: answer, "same-name") for answer in "ab")
    assert [b.loaded().generate(["x"], 1) for b in (one, two, one)] == [["a"], ["b"], ["a"]]
