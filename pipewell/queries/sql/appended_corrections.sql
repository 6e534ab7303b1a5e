SELECT * FROM depth_corrections
