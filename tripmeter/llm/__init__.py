"""Preparation of text corpora for training: duplicates, secrets, toxicity, mixing, packing, chats."""
