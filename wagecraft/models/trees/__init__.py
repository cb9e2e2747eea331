"""Distributed training and scoring of many regression trees at once (Panda et al., 2009).

The upper levels of a tree, its *top tree*, are grown level by level: each task builds histograms of
its own rows, Spark sums them, and the best splits are chosen from the sums. The root is always
split this way. Once a node has few enough rows, they are shuffled to a single task, which fits the
remaining *subtree* locally.

As a result, no task holds more than a block or a subtree, a skewed group of identical rows stays in
the top tree, and a deep tree takes a few Spark jobs instead of one or more per level.
"""
