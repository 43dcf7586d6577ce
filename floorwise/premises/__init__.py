"""Reports on flats, retail units, storage rooms, parking spaces and their service rooms.

A *part* is one element of a premise model: a room, a window or a floor outline. A *lot* is a
saleable unit, made up of the parts that share a premise number. Every report processes all given
calculations at once and is keyed by `calc_id`.
"""
