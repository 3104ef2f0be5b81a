"""An encoder for tests that tells which process encodes and whether its weights are mapped into memory."""

import os
import time

import numpy as np


class SharedEncoder:
    width = 3
    lowercase = False

    def __init__(self, log):
        self.log = log

    def build(self):
        with open(self.log, "a", encoding="utf-8") as log:
            log.write("built\n")
        return np.arange(6, dtype=np.float32)

    def attach(self, weights):
        self.weights = weights

    def encode(self, texts):
        time.sleep(0.2)
        mapped = isinstance(self.weights, np.memmap) and not self.weights.flags.writeable
        return np.array([[os.getpid(), mapped, self.weights.sum()]] * len(texts), np.float32)
