SELECT * FROM item_features
