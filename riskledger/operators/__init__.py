"""DataFrame-to-DataFrame operators: currency conversion, legs, features, list joins,
routing, dataset splits, ranking, metrics and the classifier."""
