"""Model backends: what turns a batch of prompts into raw model text.

A backend is a small picklable *description* of a model.  Executors unpickle
it, call `load()` once per Python worker (the loaded model is cached by the
backend's `cache_key`), and call `generate(prompts, max_length)` on batches.
Weights never travel inside a task closure.

What `generate` returns: one raw text per prompt, in order.  Raw text is the
exact prompt followed by the completion, which is what the clean-up step
expects (it cuts after the echoed prompt).  A backend that raises on a batch
is retried one prompt at a time, and prompts that still fail become cell
errors.
"""

from __future__ import annotations

import hashlib
import pickle
import threading
import uuid
from typing import Callable, Sequence

_LOADED: dict[str, object] = {}
_LOCK = threading.Lock()


class Backend:
    """Base class: subclasses implement `load()` returning a loaded model."""

    #: Stable name and version, part of a job's identity.
    name: str = "backend"

    def cache_key(self) -> str:
        return hashlib.sha256(pickle.dumps(self)).hexdigest()

    def load(self) -> "LoadedModel":
        raise NotImplementedError

    def loaded(self) -> "LoadedModel":
        """The model for this worker, loaded at most once per Python worker."""
        key = self.cache_key()
        with _LOCK:
            model = _LOADED.get(key)
            if model is None:
                model = self.load()
                _LOADED[key] = model
        return model


class LoadedModel:
    def generate(self, prompts: Sequence[str], max_length: int) -> list[str]:
        raise NotImplementedError


class _FunctionModel(LoadedModel):
    def __init__(self, fn: Callable[[str, int], str], batch_fn: Callable | None = None):
        self.fn = fn
        self.batch_fn = batch_fn

    def generate(self, prompts, max_length):
        if self.batch_fn is not None:
            out = list(self.batch_fn(list(prompts), max_length))
            if len(out) != len(prompts):
                raise RuntimeError("backend returned a different number of outputs than prompts")
            return out
        return [self.fn(p, max_length) for p in prompts]


class CallableBackend(Backend):
    """Wraps a picklable function `fn(prompt, max_length) -> raw text`.

    `name` must identify the function and its version, since a callable has
    no stable identity of its own.
    """

    def __init__(self, fn: Callable[[str, int], str], name: str, batch_fn: Callable | None = None):
        self.fn = fn
        self.batch_fn = batch_fn
        self.name = name
        self.instance = uuid.uuid4().hex

    def cache_key(self) -> str:
        return f"callable:{self.name}:{self.instance}"

    def load(self):
        return _FunctionModel(self.fn, self.batch_fn)


# Vowel rotation used by the dry-run backend: a -> e -> i -> o -> u -> a.
_ROTATE = str.maketrans("aeiou", "eioua")


def rotate_vowels(text: str) -> str:
    return text.translate(_ROTATE)


class _DryRunModel(LoadedModel):
    def __init__(self, spec: "DryRunBackend"):
        self.spec = spec

    def generate(self, prompts, max_length):
        out = []
        for p in prompts:
            for marker in self.spec.fail_on:
                if marker in p:
                    raise RuntimeError(f"dry run refuses a prompt containing {marker!r}")
            out.append(p + '\n"""' + rotate_vowels(self.answered(p)) + '"""\n')
        return out

    def answered(self, prompt: str) -> str:
        """The part of the prompt that the answer repeats: the cell if the template is known, else everything."""
        between = self.spec.segments
        if len(between) < 2:
            return prompt
        size = (len(prompt) - sum(map(len, between))) // (len(between) - 1)
        return prompt[len(between[0]) : len(between[0]) + size]


class DryRunBackend(Backend):
    """A deterministic stand-in model for dry runs of a job, without a GPU.

    It echoes the prompt and "answers" with the prompt's vowels rotated
    (a -> e -> i -> o -> u -> a) between triple quotes, so every stage of a
    job - prompting, batching, echo cut, clean-up, chunk saving, resuming -
    runs for real at no model cost.  `fail_on` lists substrings whose presence
    in a prompt makes the call raise, to rehearse failures; `load_log`, a
    folder on storage reachable from every worker, receives one file per load.
    Given `segments`, the rendered template around its `{text}` places, it
    answers with the cell alone.
    """

    name = "dry-run-rotate-vowels/1"

    def __init__(self, fail_on: Sequence[str] = (), load_log: str | None = None, segments: Sequence[str] = ()):
        self.fail_on = tuple(fail_on)
        self.segments = tuple(segments)
        self.load_log = load_log

    def load(self):
        if self.load_log:
            import os
            import uuid

            os.makedirs(self.load_log, exist_ok=True)
            with open(os.path.join(self.load_log, f"load-{os.getpid()}-{uuid.uuid4().hex}"), "w") as f:
                f.write(str(os.getpid()))
        return _DryRunModel(self)


def dry_run_answer(prompt: str) -> str:
    """What the dry-run backend returns for one prompt."""
    return prompt + '\n"""' + rotate_vowels(prompt) + '"""\n'


class CausalLMBackend(Backend):
    """A local causal language model from the `transformers` library.

    Untested here: neither `torch` nor `transformers` is installed in the
    build environment.  The model loads once per Python worker on the GPU
    that Spark assigned to the task (`spark.task.resource.gpu.amount`).
    Completions are decoded alone (special tokens dropped, spacing kept) and
    appended to the exact prompt; with `echo_decoded=True` the whole decoded
    sequence is returned instead, prompt included.
    """

    def __init__(self, model_id: str, quantization: str | None = None, echo_decoded: bool = False):
        if quantization not in (None, "none", "4bit", "8bit"):
            raise ValueError(f"unknown quantization {quantization!r}")
        self.model_id = model_id
        self.quantization = None if quantization == "none" else quantization
        self.echo_decoded = echo_decoded
        self.name = f"causal-lm:{model_id}:{self.quantization or 'fp16'}"

    def load(self):
        return _CausalLM(self)


class _CausalLM(LoadedModel):
    def __init__(self, spec: CausalLMBackend):
        import torch
        from transformers import AutoModelForCausalLM, AutoTokenizer

        kwargs = {"torch_dtype": torch.float16}
        if spec.quantization is not None:
            from transformers import BitsAndBytesConfig

            if spec.quantization == "4bit":
                kwargs["quantization_config"] = BitsAndBytesConfig(
                    load_in_4bit=True, bnb_4bit_quant_type="nf4", bnb_4bit_compute_dtype=torch.float16
                )
            else:
                kwargs["quantization_config"] = BitsAndBytesConfig(load_in_8bit=True)
        device = "cpu"
        try:
            from pyspark import TaskContext

            ctx = TaskContext.get()
            gpus = ctx.resources().get("gpu") if ctx is not None else None
            if gpus is not None and gpus.addresses:
                device = f"cuda:{gpus.addresses[0]}"
        except Exception:
            device = "cuda" if torch.cuda.is_available() else "cpu"
        self.torch = torch
        self.spec = spec
        self.device = device
        self.tokenizer = AutoTokenizer.from_pretrained(spec.model_id)
        if self.tokenizer.pad_token is None:
            self.tokenizer.pad_token = self.tokenizer.eos_token
        self.tokenizer.padding_side = "left"
        self.model = AutoModelForCausalLM.from_pretrained(spec.model_id, device_map={"": device}, **kwargs)

    def generate(self, prompts, max_length):
        enc = self.tokenizer(list(prompts), return_tensors="pt", padding=True).to(self.device)
        with self.torch.no_grad():
            out = self.model.generate(**enc, max_length=max_length)
        new = out[:, enc["input_ids"].shape[1]:]
        if self.spec.echo_decoded:
            return self.tokenizer.batch_decode(out, skip_special_tokens=True, clean_up_tokenization_spaces=False)
        texts = self.tokenizer.batch_decode(new, skip_special_tokens=True, clean_up_tokenization_spaces=False)
        return [p + t for p, t in zip(prompts, texts)]


def dry_run_answer_sql(prompt: str) -> str:
    """SQL (DuckDB) for the dry-run backend's answer to a prompt expression."""
    return f"({prompt} || chr(10) || '\"\"\"' || translate({prompt}, 'aeiou', 'eioua') || '\"\"\"' || chr(10))"
