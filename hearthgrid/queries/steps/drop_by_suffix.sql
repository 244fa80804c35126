SELECT * NOT SIMILAR TO '.*_(m1|sy|ref)' FROM household_spatial
