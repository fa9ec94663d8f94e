"""Operations on text corpora for language-model training data.

Each module holds one operation as DataFrame steps with its own interface;
``queries`` applies them to the corpus tables of a folder.
"""
