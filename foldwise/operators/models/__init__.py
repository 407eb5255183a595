"""Linear and gradient-boosted models, and the training set that lets them share data scans."""
