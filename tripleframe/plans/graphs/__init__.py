"""Jobs for graph traversal and graph-based learning."""
