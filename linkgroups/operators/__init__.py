"""Table operators of the label-merge rule and the edge/vertex views it needs."""
