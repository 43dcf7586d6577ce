"""Quantities of structural elements: the extract, floor standards and the bill of quantities.

A *structure type* (`sk_name`) is the class that recognition assigned to an element, such as a
column or a slab.
A *morphotype* is the type of a building section, such as a tower or a corner section.
"""
