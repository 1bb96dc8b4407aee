"""Extract the main text of web pages with a tree-structured graphical model."""
