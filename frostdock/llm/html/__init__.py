"""Extract the main text of web pages with a recurrent block labeller.

The design follows Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence
Labeling Model" (2020). The entry points are in the ``extraction`` module.
"""
