"""Operators that turn raw documents, vectors and chats into language-model training data.

Each module holds one operator; ``queries`` applies them to the tables of a
folder.  Nothing outside this subpackage depends on it.
"""
